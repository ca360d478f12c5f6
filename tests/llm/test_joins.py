from ledgerhound.llm import joins
from ledgerhound.llm.passages import remove_repeated_passages
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import get_query_plan, collect_sorted_rows, settings


def test_shuffle_join_fallback_matches_broadcast_join(spark, monkeypatch):
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text(20, n)} {generate_text(60, 'passage')}")
            for n in range(5)
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df = remove_repeated_passages(docs_df)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
        shuffled_df = remove_repeated_passages(docs_df)
        assert "BroadcastHashJoin" in get_query_plan(
            broadcast_df
        ) and "BroadcastHashJoin" not in get_query_plan(shuffled_df)
        assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(broadcast_df)
