"""Tests that task retries after a worker crash do not change records or packed sequences."""

import os
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark import TaskContext

from storemart.llm import packing, records
from storemart.llm.tokens import Vocabulary
from tests.llm.support import MANY_PARTITIONS, documents, make_document_rows, prose
from tests.support import collect_sorted_rows, settings

BASELINE_VOCABULARY = Vocabulary.named("byte_bpe_50k.json", end_id=0)
SMALL_BATCHES = MANY_PARTITIONS | {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3000",
}


@dataclass(frozen=True)
class CrashingVocabulary(Vocabulary):
    """Vocabulary that crashes its worker on the third batch of each task's first attempt.

    Each crash leaves a marker file in the `deaths` directory.
    """

    deaths: Path

    def encoder(self, spark):
        encode = super().encoder(spark)
        batch_sizes = []
        marker_dir = self.deaths

        def encode_or_crash(texts):
            task_context = TaskContext.get()
            batch_sizes.append(len(texts))
            if len(batch_sizes) == 3 and task_context.attemptNumber() == 0:
                (marker_dir / str(task_context.taskAttemptId())).touch()
                os._exit(1)
            return encode(texts)

        return encode_or_crash


@pytest.fixture
def dying(spark, tmp_path_factory):
    with settings(spark, SMALL_BATCHES):
        yield CrashingVocabulary(
            BASELINE_VOCABULARY.path,
            BASELINE_VOCABULARY.end_id,
            tmp_path_factory.mktemp("deaths"),
        )


@pytest.fixture
def docs(spark):
    df = documents(spark, make_document_rows(prose(n, 40) for n in range(150)))
    return df.repartition(3, "doc_id").sortWithinPartitions("doc_id")


def test_records_are_identical_after_task_retries(spark, docs, dying, tmp_path):
    def write_and_read(name, vocabulary):
        output_dir = tmp_path / name
        records.write_records(docs, str(output_dir), vocabulary, shard_bytes=1500)
        shards = {
            shard.name: shard.read_bytes() for shard in output_dir.glob("shards/*.rec")
        }
        return shards, collect_sorted_rows(records.read_records(spark, str(output_dir)))

    assert write_and_read("retried", dying) == write_and_read(
        "steady", BASELINE_VOCABULARY
    )
    assert len(list(dying.deaths.iterdir())) == 3


def test_packed_chunks_are_identical_after_task_retries(docs, dying):
    assert collect_sorted_rows(packing.pack(docs, dying, 64)) == collect_sorted_rows(
        packing.pack(docs, BASELINE_VOCABULARY, 64)
    )
    assert len(list(dying.deaths.iterdir())) == 3
