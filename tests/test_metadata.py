"""Assay summary documents (invented for the test)."""

from assay_matrix.operators import metadata

DOC = """<AssaySummaries xmlns="urn:example:assays">
  <AssaySummary>
    <Name>A &amp; B</Name>
    <Description>one</Description>
    <Description/>
    <Description> </Description>
    <Description>two<b>in</b>tail</Description>
    <Description><b>in</b>late</Description>
    <Target><Name>T</Name></Target>
  </AssaySummary>
</AssaySummaries>"""

PREFIXED = """<p:AssaySummaries xmlns:p="urn:x"><p:AssaySummary><p:Name>kinase K</p:Name></p:AssaySummary></p:AssaySummaries>"""
TRUNCATED = DOC[:120]


def docs(spark):
    return spark.createDataFrame([(1, DOC), (2, PREFIXED), (3, TRUNCATED), (4, None)], "aid long, xml string")


def test_property_texts(spark):
    got = {(r["aid"], r["property"]): r["texts"] for r in
           metadata.assay_property(docs(spark), ["Name", "Description", "Target/Name", "Nope"]).collect()}
    assert got[(1, "Name")] == ["A & B"]
    assert got[(1, "Description")] == ["one", " ", "two"]
    assert got[(1, "Target/Name")] == ["T"]
    assert got[(1, "Nope")] == []
    assert got[(2, "Name")] == ["kinase K"]
    assert {a for a, _ in got} == {1, 2}


def test_quarantine_and_catalog(spark):
    probs = {r["aid"]: r["problem"] for r in metadata.doc_problems(docs(spark)).collect()}
    assert probs == {3: "malformed", 4: "missing"}
    cat = {r["aid"]: r for r in metadata.catalog(docs(spark)).collect()}
    assert set(cat) == {1, 2}
    assert cat[1]["name"] == "A & B" and cat[1]["target_name"] == "T" and cat[1]["source"] is None
    assert cat[1]["descriptions"] == ["one", " ", "two"] and cat[1]["protocols"] == []


def test_no_document_fails_the_job(spark):
    """Text or a second root after the first, CDATA and comments (all made up)."""
    name = "<r><AssaySummary><Name>%s</Name></AssaySummary></r>"
    texts = [name % "x" + "stray", name % "x" + name % "y", name % "a <![CDATA[& b]]> c", name % "<!-- note -->d", "", name % "x" + "<!-- end -->\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "aid long, xml string")
    assert {r.aid for r in metadata.doc_problems(df).collect()} == {0, 1, 4}
    assert {r.aid: r.texts for r in metadata.assay_property(df, ["Name"]).collect()} == {2: ["a & b c"], 3: ["d"], 5: ["x"]}
