"""Main-text extraction with a site style tree (Yi, Liu and Li, KDD 2003).

The pages of a host are merged into one tree, stored as a table with one row per node. Nodes are keyed by
a hash of their host and path, so merging is a grouped count and no task has to load a whole site. Nodes that
repeat across a site have low entropy and form its template; nodes that vary between pages are its content.

Entropy cannot detect rotating ads or reader comments, and gives no signal for a host with a single page,
so each node's importance is also weighted by its semantic markup.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.arrays import split_batches_by_bytes, slice_by_size
from tickloom.llm.html_outline import HEADING_TAGS, TEXT_TAG, Node, Outline
from tickloom.llm.steps import broadcast_if_small, materialize
from tickloom.session import get_task_count

# Fraction of a node's importance that comes from its descendants, applied once per distinct style.
_ATTENUATION = 0.9
# Pseudocount added to each node's page count, so that two or three similar pages do not count as a template.
_PRIOR_PAGES = 3
_WEIGHT_OUTSIDE_ARTICLE = 0.2
_BATCH_BYTES = 2 << 20
_BATCH_NODES = 50_000

_NODE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int32(),
        "weight": pa.float64(),
        "is_judged": pa.bool_(),
    }
)
_FEATURE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "feature": pa.int64(),
        "chars": pa.int64(),
        "link_chars": pa.int64(),
    }
)
_SHAPES_SCHEMA = pa.schema(
    {
        "layout": pa.int64(),
        "salt": pa.int64(),
        "nodes": pa.list_(_NODE_TYPE),
        "features": pa.list_(_FEATURE_TYPE),
    }
)
_BLOCKS_SCHEMA = "page_id long, url string, salt long, layout long, places array<int>, texts array<string>"


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Extract each page's main text, returning one row per input row: ``page_id, url, text, n_chars``.

    A subtree is pruned if its importance is below ``threshold`` times that of the page's main content.
    The remaining blocks are joined in page order with single spaces, with character references decoded and
    whitespace collapsed. Null or empty HTML gives empty text. A page whose URL has no host is treated as its
    own site. Duplicate rows get the same text, and a site made up of identical pages still keeps its article.
    """
    host = F.lower(
        F.regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)", 1
        )
    )
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.when(host != "", F.xxhash64(host))
        .otherwise(F.xxhash64("html"))
        .alias("site"),
        F.pmod(
            F.xxhash64("page_id", "url"), F.lit(get_task_count(pages.sparkSession))
        ).alias("salt"),
        F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html"),
    )
    # Parsing each page twice is cheaper than materializing or shuffling its text.
    shapes = materialize(
        keyed_pages.mapInArrow(_extract_shapes, from_arrow_schema(_SHAPES_SCHEMA))
    )
    layout_masks = materialize(
        _compute_layout_masks(shapes, _build_style_tree(shapes), threshold)
    )
    blocks = keyed_pages.mapInArrow(_extract_blocks, _BLOCKS_SCHEMA)
    joined = blocks.join(
        broadcast_if_small(layout_masks, F.size("is_kept") + 64), ["layout", "salt"]
    )
    text = F.array_join(
        F.zip_with(
            "texts", "places", lambda block, idx: F.when(F.col("is_kept")[idx], block)
        ),
        " ",
    )
    return joined.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _build_style_tree(shapes: DataFrame) -> DataFrame:
    """Compute each merged node's own importance, from 0 to 1, using its smoothed page count as the entropy base.

    An element is important if its styles (lists of children) vary. A text node is important if each of
    its blocks appears on few pages and is not link text.
    """
    features = (
        shapes.select(F.inline("features"))
        .groupBy("node", "feature")
        .agg(
            F.count("*").alias("pages"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    is_style = F.col("chars") == 0
    log_pages = F.log("pages")
    nodes = features.groupBy("node").agg(
        F.count_if(is_style).alias("styles"),
        F.sum(F.when(is_style, F.col("pages"))).alias("pages"),
        F.sum(F.when(is_style, F.col("pages") * log_pages)).alias("style_logs"),
        F.sum(F.col("chars") * log_pages).alias("block_logs"),
        F.sum("chars").alias("chars"),
        F.sum("link_chars").alias("link_chars"),
    )
    log_base = F.log(F.col("pages") + _PRIOR_PAGES)
    style_score = (
        F.greatest(log_pages - F.col("style_logs") / F.col("pages"), F.lit(0.0))
        / log_base
    )
    content_score = (1 - F.try_divide("block_logs", "chars") / log_base) * (
        1 - F.try_divide("link_chars", "chars")
    )
    mean_chars = (F.col("chars") / F.col("pages")).alias("mean_chars")
    return nodes.select(
        "node",
        "styles",
        mean_chars,
        F.round(F.coalesce(content_score, style_score), 9).alias("importance"),
    )


def _compute_layout_masks(
    shapes: DataFrame, tree: DataFrame, threshold: float
) -> DataFrame:
    """Compute the mask of nodes to keep for each distinct layout. Salting avoids join skew on common layouts."""
    layouts = shapes.groupBy("layout").agg(
        F.first("nodes").alias("nodes"), F.collect_set("salt").alias("salts")
    )
    nodes = layouts.select(
        "layout", "salts", F.posexplode("nodes").alias("place", "entry")
    )
    nodes = nodes.select(
        "layout",
        F.when(F.col("place") == 0, F.col("salts")).alias("salts"),
        "place",
        "entry.*",
    )
    scored_node = F.struct(
        "place", "parent", "weight", "is_judged", "styles", "mean_chars", "importance"
    )
    return (
        nodes.join(tree, "node")
        .groupBy("layout")
        .agg(
            F.first("salts", ignorenulls=True).alias("salts"),
            F.sort_array(F.collect_list(scored_node)).alias("nodes"),
        )
        .mapInArrow(
            partial(_prune_layouts, threshold),
            "layout long, salts array<long>, is_kept array<boolean>",
        )
        .select("layout", F.explode("salts").alias("salt"), "is_kept")
    )


def _prune_layouts(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(
            batch["nodes"].value_lengths().to_numpy(), _BATCH_NODES
        ):
            masks = [
                _prune_tree(nodes, threshold)
                for nodes in batch["nodes"][rows].to_pylist()
            ]
            yield batch[rows].drop_columns("nodes").append_column(
                "is_kept", pa.array(masks, pa.list_(pa.bool_()))
            )


def _prune_tree(nodes: list[dict], threshold: float) -> list[bool]:
    """Aggregate importance bottom-up, prune low-importance subtrees top-down, and return the mask of nodes to keep."""
    own_scores = [node["importance"] * node["weight"] for node in nodes]
    chars = [node["mean_chars"] * node["weight"] for node in nodes]
    main_idx = max(range(len(nodes)), key=lambda idx: own_scores[idx] * chars[idx])
    composite_scores = own_scores.copy()
    child_score_sums = [0.0] * len(nodes)
    main_path = {main_idx}
    for idx in range(len(nodes) - 1, 0, -1):
        node = nodes[idx]
        if chars[idx] and not node["mean_chars"]:
            child_weight = _ATTENUATION ** node["styles"]
            child_score = child_score_sums[idx] / chars[idx]
            # Style variation can add importance, but a plain wrapper must not score lower than its children.
            composite_scores[idx] = max(
                child_score,
                child_weight * child_score + (1 - child_weight) * own_scores[idx],
            )
        chars[node["parent"]] += chars[idx]
        child_score_sums[node["parent"]] += chars[idx] * composite_scores[idx]
        if idx in main_path:
            main_path.add(node["parent"])

    keep_mask = [True]
    for idx, node in enumerate(nodes[1:], 1):
        should_prune = (
            node["is_judged"]
            and idx not in main_path
            and composite_scores[idx] < threshold * own_scores[main_idx]
        )
        keep_mask.append(
            keep_mask[node["parent"]] and node["weight"] > 0 and not should_prune
        )
    return keep_mask


def _semantic_node_weights(page: Outline) -> list[tuple[float, bool]]:
    """Return each node's weight and whether entropy may prune it. Plain prose in a marked-up article is always kept."""
    nodes = page.nodes
    chars = Counter()
    for node, text, _ in page.blocks:
        chars[node] += len(text)
    for node in reversed(nodes[1:]):
        chars[node.parent] += chars[node]

    # A wrapper around the whole article can look like boilerplate, e.g. a form or an element named "sidebar-left".
    first_by_tag = {
        node.tag: node
        for node in reversed(nodes)
        if node.tag in ("main", "article", "h1")
    }
    wrappers = {
        node
        for node in _with_ancestors(list(first_by_tag.values()))
        if 2 * chars[node] > chars[nodes[0]]
    }
    wrappers |= _with_ancestors([first_by_tag.get("main")])
    boilerplate = set()
    for node in nodes[1:]:
        is_wrapper = node in wrappers and node.tag not in (
            "header",
            "nav",
            "aside",
            "footer",
        )
        if node.parent in boilerplate or (node.is_furniture and not is_wrapper):
            boilerplate.add(node)

    candidates = (
        [node for node in nodes if node.tag == tag and node not in boilerplate]
        for tag in ("article", "main")
    )
    article_nodes = set(next(filter(None, candidates), []))
    article_path = _with_ancestors(list(article_nodes))
    article_chars = sum(chars[node] for node in article_nodes)
    title_path = _with_ancestors(
        [node for node in nodes[1:] if node.tag == TEXT_TAG and node.parent.tag == "h1"]
    )
    if not title_path.isdisjoint(article_nodes):
        title_path = set()
    weights = []
    for node in nodes:
        if node in boilerplate:
            weights.append((0.0, True))
        elif node.parent in article_nodes:
            article_nodes.add(node)
            weights.append(
                (
                    1.0,
                    bool(node.names)
                    and node.tag not in HEADING_TAGS
                    and 2 * chars[node] <= article_chars,
                )
            )
        else:
            is_outside = (
                bool(article_path)
                and node not in article_path
                and node not in title_path
            )
            weights.append(
                (
                    _WEIGHT_OUTSIDE_ARTICLE if is_outside else 1.0,
                    node not in article_path,
                )
            )
    return weights


def _with_ancestors(nodes: list[Node | None]) -> set[Node]:
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _layout(page: Outline, site_hash: int) -> tuple[int, list[tuple]]:
    """Return a page's layout hash and its nodes in the site style tree."""
    keys = [site_hash]
    for node in page.nodes[1:]:
        keys.append(
            _hash_text(
                f"{keys[node.parent.index]}/{node.tag}/{node.names}/{node.is_furniture}/{node.ordinal}"
            )
        )
    parents = [node.parent.index if node.parent else -1 for node in page.nodes]
    nodes = [
        (key, parent, *attrs)
        for key, parent, attrs in zip(
            keys, parents, _semantic_node_weights(page), strict=True
        )
    ]
    return _hash_text(repr(nodes)), nodes


def _extract_features(page: Outline, keys: list[int]) -> list[tuple]:
    """Return one style feature per node, marked by a zero character count, and one per distinct text node block."""
    styles = [
        (keys[node.index], _hash_text(repr(list(node.children))), 0, 0)
        for node in page.nodes
    ]
    blocks = {
        (keys[node.index], _hash_text(text)): (len(text), link_chars)
        for node, text, link_chars in page.blocks
    }
    return styles + [
        block_key + char_counts for block_key, char_counts in blocks.items()
    ]


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[Outline, int, list[tuple]]]:
    for html, site_hash in zip(
        batch["html"].to_pylist(), batch["site"].to_pylist(), strict=True
    ):
        page = Outline(html)
        yield page, *_layout(page, site_hash)


def _extract_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "html", _BATCH_BYTES):
        columns = defaultdict(list, salt=batch["salt"])
        for page, layout_hash, nodes in _parse_pages(batch):
            columns["layout"].append(layout_hash)
            columns["nodes"].append(nodes)
            columns["features"].append(
                _extract_features(page, [node[0] for node in nodes])
            )
        yield pa.RecordBatch.from_pydict(columns, _SHAPES_SCHEMA)


def _extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "html", _BATCH_BYTES):
        layout_hashes, node_indices, texts = [], [], []
        for page, layout_hash, _ in _parse_pages(batch):
            layout_hashes.append(layout_hash)
            node_indices.append([node.index for node, _, _ in page.blocks])
            texts.append([text for _, text, _ in page.blocks])
        yield (
            batch.select(["page_id", "url", "salt"])
            .append_column("layout", pa.array(layout_hashes, pa.int64()))
            .append_column("places", pa.array(node_indices, pa.list_(pa.int32())))
            .append_column("texts", pa.array(texts, pa.list_(pa.string())))
        )
