"""End-to-end pipeline tests, including jobs run on empty tables."""

import pyarrow.parquet as pq
import pytest
from cardsieve.llm import jobs
from cardsieve.sources.tables import read_table
from tests.llm.corpus import collect_records, write_corpus


@pytest.mark.parametrize(
    "job",
    [
        jobs.language_model_scores,
        jobs.toxicity_scores,
        jobs.source_mix,
        jobs.chat_windows,
        jobs.pseudonymised_documents,
        jobs.secret_findings,
    ],
)
def test_empty_input_returns_no_rows(spark, small, tmp_path, job):
    empty_tables = {
        name: pq.read_table(f"{small}/{name}.parquet")[:0]
        for name in ("benchmark", "labels", "conversations")
    }
    assert collect_records(job(spark, write_corpus(tmp_path, [], **empty_tables))) == []
