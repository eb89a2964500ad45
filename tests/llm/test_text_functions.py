"""Test that text UDFs pass complete texts to the NumPy code, in order and in bounded batches."""

from pyspark.sql.functions import col, lit, repeat

from daybook.llm.text_functions import BATCH_BYTES, make_text_udf


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic crawled pages: one encoded as Latin-1, and one truncated mid-character.
    rows = [
        ("café au lait".encode("latin-1"),),
        ("a €".encode()[:-1],),
        ("é".encode(),),
        (None,),
    ]
    pages_df = spark.createDataFrame(rows, "payload binary")
    passthrough_col = make_text_udf(lambda texts: texts, "string")(
        col("payload").cast("string")
    )
    actual = [text for text, in pages_df.select(passthrough_col).collect()]
    assert actual == ["caf� au lait", "a �", "é", ""]


def test_batch_size_is_bounded(spark):
    texts_df = spark.range(0, 1_000, numPartitions=1).select(
        repeat(lit("a"), 1_000).alias("text")
    )
    batch_size_udf = make_text_udf(
        lambda batch: [sum(map(len, batch))] * len(batch), "bigint"
    )
    sizes = [size for size, in texts_df.select(batch_size_udf("text")).collect()]
    assert len(sizes) == 1_000 and 1_000 < max(sizes) <= BATCH_BYTES
