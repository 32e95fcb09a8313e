"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

The page trees of each host are merged by node path. Nodes whose text and child elements are the
same across pages belong to the site template, while nodes that vary hold content. Two entropy
scores measure this variation, and low-importance subtrees are pruned from every page.

Entropy provides no signal for single-page hosts or for ads that never repeat. Importance is
therefore also scaled by boilerplate markup and link density, and only the subtree containing most
of the remaining text is kept.

Pages are parsed once. Merging uses partial aggregation, so a large host does not become a hot key.
Nodes are classified once per distinct layout, and texts are shuffled only if the resulting masks
are too large to broadcast.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    lower,
    md5,
    min_by,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linktime.llm.batches import decode_texts, rebatch_by_text_size
from linktime.llm.documents import TEXT_CODEC, text_or_empty
from linktime.llm.page_tree import PageTree, stable_hash
from linktime.operators.skew import fits_broadcast, apply_join_hint
from linktime.sources.scratch import materialize

MIN_IMPORTANCE = 0.5

# The paper's attenuating factor: the more styles a node has, the more weight their entropy gets.
_ATTENUATION = 0.9
_BOILERPLATE_FACTOR = 0.1

# Minimum fraction of a node's important text for a child to become the main subtree (with and
# without a titled article, respectively), and for a subtree to be exempt from pruning as a whole.
_ARTICLE_SHARE = 0.1
_MAIN_SHARE = 0.6
_SAFE_SHARE = 0.25

# Numbers are normalized in blocks up to this length, so varying dates and counters compare equal.
_SHORT_BLOCK_CHARS = 200

_NODE_KEY = ["site", "id"]
_PARSED_SCHEMA = (
    "nodes array<struct<id: bigint, parent: int, label: string, is_furniture: boolean, "
    "is_article: boolean, has_title: boolean, chars: bigint, link_chars: bigint, style: bigint>>, "
    "owners array<int>, texts array<string>"
)


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null HTML or a page with no important content yields empty
    text. A page whose URL is null or has no host is treated as its own site. Duplicate pages count
    once in the style tree, but every input row gets a result. Other columns are ignored, and empty
    input returns no rows.
    """
    parsed = parse_pages(pages)
    layout_masks = materialize(
        _classify_layout_nodes(parsed, build_style_trees(parsed), min_importance),
        "layouts",
    )
    avg_mask_size = layout_masks.agg(avg(size("kept"))).first()[0] or 0
    can_broadcast = fits_broadcast(layout_masks, 2 + int(avg_mask_size) // 8)
    content_blocks = F.filter(
        "texts", lambda _, index: col("kept")[col("owners")[index]]
    )
    joined = parsed.join(apply_join_hint(layout_masks, can_broadcast), "layout")
    return joined.select(
        "page_id", "url", array_join(content_blocks, "\n").alias("text")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse and materialize each page's ``PageTree``, ``site``, and layout and text block hashes."""
    html = text_or_empty(pages, "html")
    host = lower(
        regexp_extract("url", r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1)
    )
    site = coalesce(nullif(host, lit("")), concat(lit("#"), md5(html)))
    inputs = pages.select("page_id", "url", site.alias("site"), html.alias("text"))
    parsed_schema = StructType.fromDDL(_PARSED_SCHEMA)
    arrow_schema = to_arrow_schema(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, 2_000_000):
            columns = zip(*map(_parse_page, decode_texts(chunk["text"])), strict=True)
            chunk = chunk.drop_columns("text")
            for field, values in zip(arrow_schema, columns, strict=True):
                chunk = chunk.append_column(field, pa.array(values, field.type))
            yield from chunk.to_batches()

    def build_block_feature(node_index: Column, text: Column) -> Column:
        is_short = octet_length(text) <= _SHORT_BLOCK_CHARS
        normalized_text = when(is_short, regexp_replace(text, r"\d+", "0")).otherwise(
            text
        )
        return struct(
            node_index.alias("owner"),
            xxhash64(normalized_text).alias("hash"),
            octet_length(text).alias("bytes"),
        )

    trees = inputs.mapInArrow(
        parse_batches, StructType([*inputs.schema[:3], *parsed_schema])
    )
    layout_hash = xxhash64("site", "nodes.id", "nodes.is_furniture", "nodes.has_title")
    with_features = trees.withColumns(
        {
            "layout": layout_hash,
            "features": zip_with("owners", "texts", build_block_feature),
        }
    )
    return materialize(with_features, "parsed-pages", compression=TEXT_CODEC)


def build_style_trees(parsed: DataFrame) -> DataFrame:
    """Compute the mean ``chars`` and the ``importance`` for each ``site`` and node ``id``.

    ``presentation`` is the entropy of the node's styles, using its page count as the log base.
    ``content`` is one minus the mean entropy of its text blocks across the site's pages, relative
    to the site's most varied node. Either score raises importance; link density lowers it.
    """
    pages = materialize(_deduplicate_pages(parsed), "distinct-pages")
    nodes = materialize(
        _aggregate_style_stats(pages).join(_contents(pages), _NODE_KEY, "left"),
        "style-nodes",
    )
    site_stats = nodes.groupBy("site").agg(
        log1p(F.max("pages")).alias("most_spread"),
        F.min(when(~col("is_furniture"), col("spread"))).alias("least_spread"),
    )

    entropy_range = col("most_spread") - coalesce("least_spread", lit(0.0))
    content_score = least(
        lit(1.0), (col("most_spread") - col("spread")) / entropy_range
    )
    style_score = (1 - F.pow(_ATTENUATION, "styles")) * col("presentation")
    importance = (1 - (1 - col("content")) * (1 - style_score)) * (
        1 - col("link_share")
    )
    trees = (
        nodes.join(materialize(site_stats, "sites"), "site")
        .withColumn(
            "content", when(col("spread").isNull(), 0.0).otherwise(content_score)
        )
        .withColumn("importance", importance)
        .select(
            *_NODE_KEY,
            "label",
            "pages",
            "chars",
            "presentation",
            "content",
            "importance",
        )
    )
    return materialize(trees, "style-trees")


def compute_content_mask(nodes: Sequence[dict], min_importance: float) -> list[bool]:
    """Return whether to keep each layout node's own text. Parents must precede their children."""
    is_important = [node["importance"] >= min_importance for node in nodes]
    chars = [node["chars"] for node in nodes]
    weighted_chars = [node["chars"] * node["importance"] for node in nodes]
    node_scores = [
        value * important
        for value, important in zip(weighted_chars, is_important, strict=True)
    ]
    has_title = [
        node["has_title"] and important
        for node, important in zip(nodes, is_important, strict=True)
    ]
    subtree_scores = list(node_scores)
    has_article = [False] * len(nodes)
    children: list[list[int]] = [[] for _ in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        parent = nodes[index]["parent"]
        has_article[index] |= nodes[index]["is_article"] and has_title[index]
        for totals in (chars, weighted_chars, subtree_scores):
            totals[parent] += totals[index]
        for flags in (has_title, has_article):
            flags[parent] |= flags[index]
        if subtree_scores[index]:
            children[parent].append(index)

    main_root = 0
    while children[main_root] and not nodes[main_root]["label"].startswith("article"):
        best = max(
            children[main_root],
            key=lambda i: (has_article[i], has_title[i], subtree_scores[i]),
        )
        labels = [nodes[child]["label"] for child in children[main_root]]
        is_standalone = (
            not node_scores[main_root] and labels.count(nodes[best]["label"]) == 1
        )
        min_share = _ARTICLE_SHARE if has_article[best] else _MAIN_SHARE
        if subtree_scores[best] < min_share * subtree_scores[main_root] or not (
            has_article[best] or is_standalone
        ):
            break
        main_root = best

    in_main_subtree = [index == main_root for index in range(len(nodes))]
    for index in range(main_root + 1, len(nodes)):
        is_protected = (
            has_title[index]
            or subtree_scores[index] >= _SAFE_SHARE * subtree_scores[main_root]
        )
        is_noise = (
            weighted_chars[index] < min_importance * chars[index] and not is_protected
        )
        in_main_subtree[index] = (
            in_main_subtree[nodes[index]["parent"]] and not is_noise
        )
    return [
        included and important
        for included, important in zip(in_main_subtree, is_important, strict=True)
    ]


def _parse_page(html: str) -> tuple[list[tuple], list[int], list[str]]:
    page = PageTree(html)
    nodes = [
        (
            node.id,
            node.parent,
            node.label,
            node.is_furniture,
            node.is_article,
            node.has_title,
        )
        + (node.chars, node.link_chars, stable_hash(" ".join(node.style)))
        for node in page.nodes
    ]
    return nodes, page.owners, page.texts


def _deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Keep one page per ``version``, a hash of the layout and its non-boilerplate text."""
    content_features = F.filter(
        "features", lambda feature: ~col("nodes")[feature["owner"]]["is_furniture"]
    )
    page = struct("nodes", "features")
    return (
        parsed.groupBy("site", xxhash64("layout", content_features).alias("version"))
        .agg(min_by(page, xxhash64(page)).alias("page"))
        .select("site", "version", "page.*")
    )


def _aggregate_style_stats(pages: DataFrame) -> DataFrame:
    """Aggregate each node's page count, text statistics, style count and style entropy."""
    by_style = (
        pages.select("site", inline("nodes"))
        .groupBy(*_NODE_KEY, "label", "style")
        .agg(
            count("*").alias("pages"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
            bool_and("is_furniture").alias("is_furniture"),
        )
    )
    total_pages = F.sum("pages")
    concentration = try_divide(
        F.sum(col("pages") * log("pages")), total_pages * log(total_pages)
    )
    return by_style.groupBy(*_NODE_KEY, "label").agg(
        total_pages.alias("pages"),
        count("*").alias("styles"),
        (1 - coalesce(concentration, lit(0.0))).alias("presentation"),
        (F.sum("chars") / total_pages).alias("chars"),
        (F.sum("link_chars") / greatest(F.sum("chars"), lit(1))).alias("link_share"),
        bool_and("is_furniture").alias("is_furniture"),
    )


def _contents(pages: DataFrame) -> DataFrame:
    """Compute each node's ``spread``: the size-weighted mean entropy of its blocks across pages."""
    blocks = pages.select(
        "site", "version", col("nodes.id").alias("ids"), inline("features")
    )
    by_block = (
        blocks.groupBy("site", col("ids")[col("owner")].alias("id"), "hash")
        .agg(count_distinct("version").alias("pages"), F.max("bytes").alias("bytes"))
        .withColumn("weight", col("pages") * col("bytes"))
    )
    mean_entropy = F.sum(col("weight") * log("pages")) / F.sum("weight")
    return by_block.groupBy(_NODE_KEY).agg(mean_entropy.alias("spread"))


def _classify_layout_nodes(
    parsed: DataFrame, trees: DataFrame, min_importance: float
) -> DataFrame:
    """Compute the ``kept`` mask, with one flag per node, for each distinct ``layout``."""

    @arrow_udf("array<boolean>")
    def content_mask_udf(layouts: pa.Array) -> pa.Array:
        masks = [
            compute_content_mask(nodes.as_py(), min_importance) for nodes in layouts
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    layouts = parsed.select("layout", "site", "nodes").dropDuplicates(["layout"])
    layout_nodes = layouts.select(
        "layout", "site", posexplode("nodes").alias("place", "node")
    )
    node_fields = ("node.parent", "node.is_article", "node.has_title")
    boilerplate_factor = when(col("node.is_furniture"), _BOILERPLATE_FACTOR).otherwise(
        1.0
    )
    importance = (col("importance") * boilerplate_factor).alias("importance")
    node = struct("place", *node_fields, "label", "chars", importance)
    return (
        layout_nodes.withColumn("id", col("node.id"))
        .join(trees, _NODE_KEY)
        .groupBy("layout")
        .agg(sort_array(collect_list(node)).alias("nodes"))
        .select("layout", content_mask_udf("nodes").alias("kept"))
    )
