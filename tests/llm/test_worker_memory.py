"""Test the memory usage of a reused Python worker during and after a job."""

import gc
import weakref
from pathlib import Path

import pyarrow as pa

from gustline.llm import arrays
from gustline.llm.packing import decompose
from gustline.llm.tokenization import TextEncoder, resolve_tokenizer_path
from tests.support import override_spark_conf

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_encoder_is_freed_without_garbage_collection():
    encoder = TextEncoder(
        Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    assert encoder.encode(pa.array(["some words"])).values
    encoder_ref = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert encoder_ref() is None
    finally:
        gc.enable()


def test_packing_reduces_arrow_batch_size_unless_explicitly_configured(spark):
    docs = spark.sql("SELECT 1 AS doc_id, 'some words' AS text")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    arrays.limit_arrow_batch_size(spark)
    assert int(spark.conf.get(BATCH_BYTES_SETTING)) > arrays.SLICE_BYTES
    decompose(docs, tokenizer_path, end_id=1)
    assert int(spark.conf.get(BATCH_BYTES_SETTING)) < 2 << 20
    with override_spark_conf(spark, {BATCH_BYTES_SETTING: "32m"}):
        decompose(docs, tokenizer_path, end_id=1)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
