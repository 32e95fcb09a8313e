import duckdb
import pytest

from linktime.llm import exact_dedup, queries
from linktime.llm.exact_dedup import (
    ContentHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from linktime.settings import MAX_BROADCAST_BYTES
from tests.comparing import assert_same_rows
from tests.llm.samples import documents, make_text, with_clashing_columns

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_query_matches_reference_sql(spark, medium_dir):
    table = duckdb.read_parquet(f"{medium_dir}/documents.parquet")
    expected = table.query("documents", queries.EXACT_COPY_GROUPS_SQL)
    result_df = queries.exact_copy_groups(spark, medium_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_hash_table_resolves_collisions_by_content():
    table = ContentHashTable(4, hasher=lambda content: -1)
    assert list(map(table.number, [b"a", b"b", b"a", b"", b"ab", b"b"])) == [
        0,
        1,
        0,
        2,
        3,
        1,
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_large_group_spills_until_buckets_fit_size_limit(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure({MAX_BROADCAST_BYTES.key: broadcast_bytes})
    max_bucket_weights = []
    original_resolve = exact_dedup._resolve_buckets

    def resolve_spy(entries_df):
        bucket_weights = dict(entries_df.groupBy("bucket").sum("weight").collect())
        max_bucket_weights.append(max(bucket_weights.values(), default=0))
        return original_resolve(entries_df)

    monkeypatch.setattr(exact_dedup, "_resolve_buckets", resolve_spy)
    rows = [(n, "the same" if n % 3 == 0 else make_text(n // 6, 5)) for n in range(300)]
    ids_by_text = {
        text: [n for n, other_text in rows if other_text == text] for _, text in rows
    }
    result_df = find_exact_duplicates(
        documents(spark, rows).repartition(4), bucket_bytes=2000
    )
    assert_same_rows(
        result_df.select(RESULT_COLUMNS),
        [
            (
                n,
                max(ids_by_text[text]),
                len(ids_by_text[text]),
                n == max(ids_by_text[text]),
            )
            for n, text in rows
        ],
    )
    assert len(max_bucket_weights) > 1 and max(max_bucket_weights) <= 2000


def test_edge_case_rows(spark):
    long_text = make_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "Abc"),
        (4, "aBC"),
        (None, "abc"),
        (5, "É"),
        (6, "é"),
    ]
    rows += [
        (7, long_text),
        (8, long_text + "."),
        (9, "twice"),
        (9, "twice"),
        (None, "alone"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert_same_rows(
        find_exact_duplicates(docs).select(RESULT_COLUMNS),
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 4, 3, False),
            (4, 4, 3, True),
            (None, 4, 3, False),
        ]
        + [(n, n, 1, True) for n in (5, 6, 7, 8, None)]
        + [(9, 9, 2, True), (9, 9, 2, False)],
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(n,) for n in (2, 4, 5, 6, 7, 8, 9, None)]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
