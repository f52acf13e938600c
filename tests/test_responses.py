"""Classification and parsing of stored responses (bodies invented for the test)."""

from pyspark.sql import functions as F

from assay_matrix.sources.responses import parse_body, parse_responses

CASES = [
    (200, "AID,CID,Bioactivity Outcome\n100,11,Active\n", "ok", [(1, 100, 11, "Active")]),
    (200, 'Note,Bioactivity Outcome,AID\n"a, ""b""\nc",Probe,300\n', "ok", [(1, 300, None, "Probe")]),
    (200, "AID,CID,Bioactivity Outcome\n", "ok", []),
    (404, "Status: 404\n", "not_found", []),
    (200, "AID,CID,Bioactivity Outcome\n100,11,Active\n1,2,3,4,5\n", "malformed", []),
    (200, "", "malformed", []),
    (None, None, "transport", []),
    (503, "Status: 503\nMessage: busy, retry later\n", "malformed", []),
    (200, 'AID,CID,Bioactivity Outcome\n100,11,"Act\n', "malformed", []),
    (200, " AID , CID ,Bioactivity Outcome\nx,12,\n\n7,,Inactive\n200", "ok",
     [(1, None, 12, None), (2, 7, None, "Inactive"), (3, 200, None, None)]),
]


def test_parse_body_cases():
    for status, body, cls, recs in CASES:
        c, _, n, rows = parse_body(status, body)
        assert c == cls, (status, body)
        assert n == len(recs)
        assert [(r["line"], r["aid"], r["cid"], r["outcome"]) for r in rows] == recs


def test_parse_responses_on_spark(spark):
    rows = [(i + 1, s, b) for i, (s, b, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id long, status int, body string")
    got = parse_responses(df).select("request_id", "class", "n_records").collect()
    assert [(r["class"], r["n_records"]) for r in sorted(got, key=lambda r: r["request_id"])] == [
        (c, len(recs)) for _, _, c, recs in CASES
    ]
    recs = parse_responses(df).select("request_id", F.explode("records").alias("r")).count()
    assert recs == sum(len(x[3]) for x in CASES)


def test_fields_of_any_length_are_valid():
    from assay_matrix.sources.responses import parse_body

    kind, _, n, _ = parse_body(200, f"AID,CID,Bioactivity Outcome,Note\n1,2,Active,{'x' * 200_000}\n")
    assert (kind, n) == ("ok", 1)
