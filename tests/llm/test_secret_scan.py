import random
from math import log2

from assay_matrix.llm.secret_scan import KINDS, WINDOW, find_secrets, random_stretches, secret_report

from .samples import empty_docs, odd_docs, odd_rows

# Made-up values in the shape of credentials; none was ever valid.
RANDOM = "q7Zk2LxV9bTn4RwY8mPc3HdS"
HEX = "0123456789abcdef" * 2


def spans(spark, text, **settings):
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), **settings).first()
    return [tuple(s) for s in found.spans]


def test_patterns(spark):
    text = f"é Password = 'abcd1234' token:short AKIA{'Z' * 12} AKIA{'Z' * 11} {HEX} {HEX[:31]}"
    found = [s for s in spans(spark, text) if s[0] in ("assign", "access", "hex")]
    assert [(k, text[a:b]) for k, a, b in found] == [("assign", "Password = 'abcd1234"), ("access", "AKIA" + "Z" * 12), ("hex", HEX)]


def test_a_short_value_uses_up_the_name_inside_it(spark):
    assert spans(spark, "password=token:abcdefgh") == []


def test_random_strings_and_allow_list(spark):
    text = f"see {RANDOM} and 123e4567-e89b-12d3-a456-426614174000 or thisisaverylongwordwithoutdigits"
    assert [(k, text[a:b]) for k, a, b in spans(spark, text)] == [("entropy_alnum", RANDOM)]
    assert spans(spark, text, allowed=(RANDOM, "[0-9a-f-]+")) == []


def test_a_key_with_a_prefix_is_no_name(spark):
    key = "sk-7f3k9q2m8x1v5b0n4c6zt2"  # made up
    text = f"use {key} in docs/how-to_guides/2024-06/first-steps-with-quick-jobs"
    assert [text[a:b] for _, a, b in spans(spark, text)] == [key]


def test_random_strings_of_a_single_case(spark):
    rng = random.Random(2)
    for letters in ("abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"):
        for prefix in ("", "key_"):
            keys = [prefix + "".join(rng.choices(letters, k=20)) for _ in range(500)]  # made up
            rows = spark.createDataFrame(list(enumerate(keys)), "doc_id long, text string")
            assert find_secrets(rows).filter("size(spans) > 0").count() >= 485


def test_random_strings_of_every_class(spark):
    rng = random.Random(5)
    small, large, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for letters in ("0123456789abcdef", small + digits, large + "234567", small + large, small + large + digits, small + large + digits + "+/", small + large + digits + "-_"):
        for length in (20, 24, 40):
            keys = ["".join(rng.choices(letters, k=length)) for _ in range(1000)]  # made up
            rows = spark.createDataFrame(list(enumerate(keys)), "doc_id long, text string")
            assert find_secrets(rows).filter("size(spans) > 0").count() >= 970, (letters, length)


def test_ordinary_paths_are_no_secrets(spark):
    rng = random.Random(6)
    words = "content uploads image Annual report final draft thumb medium Photo archive images product blue shirt guide first steps src main java util README index assets static".split()

    def part():
        word = rng.choice(words)
        return rng.choice([word, word, f"{word}{rng.randint(1, 99)}", str(rng.randint(1990, 2030)), f"{rng.randint(1, 12):02}", f"IMG_{rng.randint(10**7, 10**8)}", f"{word}{rng.choice(words).title()}", word.upper()])

    paths = ["".join(part() + rng.choice("/-_/") for _ in range(rng.randint(4, 9))) for _ in range(1000)]
    rows = spark.createDataFrame(list(enumerate(paths)), "doc_id long, text string")
    assert find_secrets(rows).filter("size(spans) > 0").collect() == []


def test_a_placeholder_hides_only_its_own_part(spark):
    key = "Zk3f9Qx7Lm2Vb8Nc5Rt1Yw4"  # made up
    text = f"see docs/example/{key} and docs/example/{key[:9]}EXAMPLE{key[9:]}"
    assert [key in text[a:b] for _, a, b in spans(spark, text)] == [True]


def test_running_counts_equal_entropy_of_each_window():
    text = "aaaaaaaaaaaaaaaaaaaaaaaa" + RANDOM + "abababababababababababab" + RANDOM[::-1]
    covered = set()
    for i in range(len(text) - WINDOW + 1):
        w = text[i : i + WINDOW]
        if -sum(w.count(c) / WINDOW * log2(w.count(c) / WINDOW) for c in set(w)) >= 3.5:
            covered |= set(range(i, i + WINDOW))
    assert {i for a, b in random_stretches(text, (3.5,) * 5) for i in range(a, b)} == covered


def test_odd_rows(spark, tmp_dir):
    odd_docs(spark).write.parquet(f"{tmp_dir}/documents.parquet")
    rows = secret_report(spark, tmp_dir).collect()
    assert len(rows) == len(odd_rows())
    assert all(r.spans == "" and r.n_hex == 0 for r in rows if r.doc_id in (1, 2, 3, 4, None))
    assert find_secrets(empty_docs(spark)).collect() == []
    assert len(set(KINDS)) == 6
