"""Jobs that save files besides their result: the files hold what they should."""

import glob

import pytest
from pyspark.sql import functions as F

from assay_matrix.plans import consensus, responses
from assay_matrix.session import checkpoint_root


@pytest.fixture()
def run(spark, data_dir):
    """Run a job on small tables; returns its result and a reader of the newest output of a name."""

    def start(job):
        before = set(glob.glob(f"{root}/*"))
        result = job(spark, f"{data_dir}/sf0.001")

        def saved(name):
            found = [p for p in set(glob.glob(f"{root}/*")) - before if p.rsplit("/", 1)[1].startswith(name)]
            assert len(found) == 1, name
            return found[0]

        return result, saved

    root = checkpoint_root(spark).removeprefix("file:")
    return start


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(a.columns)).isEmpty()


def test_skipped_entries_are_saved(spark, run, data_dir):
    _, saved = run(consensus.roster_consensus_matrix)
    back = spark.read.option("header", "true").csv(saved("consensus-skipped"))
    assert back.count() == consensus.consensus_skipped(spark, f"{data_dir}/sf0.001").count() > 0


def test_response_jobs_save_what_failed(spark, run, data_dir):
    malformed = responses.quarantined_responses(spark, f"{data_dir}/sf0.001").select("request_id")
    for job in (responses.response_status, responses.consensus_matrix_from_responses):
        _, saved = run(job)
        back = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(saved("response-quarantine"))
        assert same(back.select(F.col("request_id").cast("long")), malformed) and back.filter("detail is null").isEmpty()
    skipped = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(saved("response-skipped"))
    want = responses.skipped_from_responses(spark, f"{data_dir}/sf0.001")
    assert same(skipped.select(F.col("pos").cast("long"), "reason"), want.select("pos", "reason"))
