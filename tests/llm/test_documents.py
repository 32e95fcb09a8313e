from linktime.llm.documents import row_key
from linktime.sources.scratch import materialize
from tests.llm.samples import documents


def test_join_after_deduplicating_on_row_key_avoids_extra_shuffle(spark, capsys):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "b"), (2, None)])
    docs = materialize(docs.repartition(2), "documents")
    keys_df = materialize(docs.select(row_key(docs)).distinct(), "keys")
    texts_df = docs.select(row_key(docs), "text").dropDuplicates(["row_key"])
    joined_df = texts_df.join(keys_df.hint("merge"), "row_key")

    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert joined_df.count() == 3
