from roadtoll.llm.batches import ARROW_BATCH_CONF, with_batch_limit
from roadtoll.session import shuffle_partitions
from tests.llm.corpus import make_text_df, with_conflicting_columns


def get_batch_sizes(df) -> list[int]:
    def count_batch_rows(batches):
        return (batch.from_pydict({"rows": [len(batch)]}) for batch in batches)

    sizes_df = df.select("text").coalesce(1).mapInArrow(count_batch_rows, "rows long")
    return [row_count for (row_count,) in sizes_df.collect()]


def test_batch_limit_caps_batch_size_and_preserves_caller_session_and_cache(
    spark, configure
):
    docs_df = with_conflicting_columns(
        make_text_df(spark, [(n, "x" * 2**20) for n in range(12)])
    ).cache()
    try:
        for num_partitions in (3, 5):
            configure("spark.sql.shuffle.partitions", str(num_partitions))
            limited_df = with_batch_limit(docs_df)
            assert shuffle_partitions(limited_df.sparkSession) == num_partitions
        assert (
            limited_df.dtypes == docs_df.dtypes
            and with_batch_limit(limited_df) is limited_df
        )
        assert max(get_batch_sizes(limited_df)) <= 5 and get_batch_sizes(docs_df) == [
            12
        ]
        assert (
            docs_df.storageLevel.useMemory
            and not ARROW_BATCH_CONF.keys() & spark.conf.getAll.keys()
        )
    finally:
        docs_df.unpersist()
