"""Extract the main text of web pages by inferring a template per host (after Arasu and Garcia-Molina, 2003).

1. Compute an occurrence vector for each token: its count on each of the host's pages. Frequent tokens
   with equal vectors form an equivalence class and most likely come from the same part of a template.
   Vectors are compared by a hash that supports partial aggregation, so a host's pages never need to
   be collected in a single task.
2. Build the template from the valid classes: those that have a consistent order across pages and nest
   within the host's markup. All other page content fills the slots between the template's tokens.
3. Select the article container: the innermost template element that dominates the host's non-template
   prose, normalized per page. Links and content marked up as menus, ads or comments are not prose.
4. Extract the non-template text from the container and from related parts of the article around it,
   such as a lead or shorter sections.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.html_tokens import Token, tokenize_page
from eventloom.llm.rows import (
    pack_passthrough_columns,
    iter_chunk_slices,
    unpack_passthrough_columns,
    sanitize_text,
)
from eventloom.operators.lookup import join_lookup_table
from eventloom.workspace import materialize

MIN_TEMPLATE_PAGES = 5
MIN_PAGE_FRACTION = 0.1

# An element is dominant if it holds more than _DOMINANT_SHARE of the prose on its pages. A child of a dominant
# element also qualifies if it is unlike its siblings and has over _DOMINANT_LEAD times the prose of any of them.
_DOMINANT_SHARE, _DOMINANT_LEAD = 0.6, 1.5
_PAGE_KEY = 0
# Fixed-point scale for fractions of a page's prose. Integer sums do not depend on aggregation order.
_PARTS_PER_PAGE = 1 << 24
_ROOT_LABELS = ("", "html", "body")
# Keywords in an id or class attribute that commonly indicate article content.
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(lead|lede|intro|introduction|standfirst|summary|abstract|subtitle"
    r"|article|story|body|text|chapter|continued|conclusion|outro|footnotes)(?![a-z])"
)
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_OCCURRENCE_SCHEMA = (
    "host string, page long, key long, parent long, position long, count long, is_element boolean, "
    "may_hold_article boolean, is_unlike_siblings boolean, prose long, page_prose long"
)


class _FrequentToken(NamedTuple):
    """A host's frequent token, with statistics aggregated over the pages that contain it."""

    key: int
    parent: int
    vector: int
    pages: int
    is_element: bool
    may_hold_article: bool
    is_unlike_siblings: bool
    is_ordered: bool
    prose: int
    page_prose: int


class _WeightedElement(NamedTuple):
    """An element with its non-template prose weight and the total weight of the pages that contain it."""

    parent: int
    is_unlike_siblings: bool
    prose: float
    page_prose: float


def infer_templates(
    pages: DataFrame,
    min_pages: int = MIN_TEMPLATE_PAGES,
    min_fraction: float = MIN_PAGE_FRACTION,
) -> DataFrame:
    """Return the ``fixed_blocks`` and ``article_elements`` token keys for each ``host`` with enough pages.

    A token is frequent if it appears on at least ``min_pages`` and ``min_fraction`` of its host's pages. A single
    task processes a host's frequent tokens, which number at most ``1 / min_fraction`` times those of an average page.
    """
    host_pages = pages.select(_extract_host(), sanitize_text("html")).filter(
        "host IS NOT NULL"
    )
    occurrences = materialize(
        host_pages.mapInArrow(_extract_token_occurrences, _OCCURRENCE_SCHEMA),
        "page-tokens",
    )
    token_stats = occurrences.groupBy(
        "host", "key", "parent", "is_element", "may_hold_article", "is_unlike_siblings"
    ).agg(
        F.bit_xor(F.xxhash64("page", "count")).alias("vector"),
        F.count("*").alias("pages"),
        F.sum("prose").alias("prose"),
        F.sum("page_prose").alias("page_prose"),
    )
    repeated = materialize(
        token_stats.filter(F.col("pages") >= min_pages), "repeated-tokens"
    )
    page_counts = repeated.filter(F.col("key") == _PAGE_KEY).select(
        "host", F.col("pages").alias("host_pages")
    )
    frequent = join_lookup_table(repeated, page_counts, ["host"]).filter(
        F.col("pages") >= min_fraction * F.col("host_pages")
    )
    frequent = materialize(frequent, "frequent-tokens")

    # Tokens form a tree, so a class is consistently ordered if its members under each parent are.
    sibling_keys = ["host", "vector", "parent"]
    order_flags = (
        join_lookup_table(
            occurrences, frequent.select("host", "key", "vector"), ["host", "key"]
        )
        .groupBy(*sibling_keys, "page")
        .agg(
            F.xxhash64(
                F.sort_array(F.collect_list(F.struct("position", "key")))["key"]
            ).alias("order")
        )
        .groupBy(*sibling_keys)
        .agg((F.min("order") == F.max("order")).alias("is_ordered"))
    )
    templates = (
        frequent.join(order_flags, sibling_keys)
        .groupBy("host")
        .applyInArrow(
            _build_template,
            "host string, fixed_blocks array<long>, article_elements array<long>",
        )
    )
    return materialize(templates, "templates")


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract the article ``text`` and its length ``n_chars`` from each row's full ``html`` document.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks
    are joined with newlines. If ``templates`` is not provided, it is inferred from ``pages``.

    If no template matches a page (e.g. its ``url`` is null or its host has too few pages), nothing is
    treated as template text and the article is located from that page's prose alone. The same applies
    to a host whose pages are all duplicates. Null or empty HTML produces empty text. Duplicate rows are
    preserved, and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract_text_udf(
        html: pa.Array, fixed_blocks: pa.Array, article_elements: pa.Array
    ) -> pa.Array:
        texts = (
            _extract_page_text(
                tokenize_page(page.as_py()),
                set(block_keys.as_py() or ()),
                set(element_keys.as_py() or ()),
            )
            for page, block_keys, element_keys in zip(
                html, fixed_blocks, article_elements
            )
        )
        return pa.array(texts, pa.string())

    host_templates = infer_templates(pages) if templates is None else templates
    joined = join_lookup_table(
        pages.select(
            pack_passthrough_columns(keep), _extract_host(), sanitize_text("html")
        ),
        host_templates,
        ["host"],
        "left",
    )
    extracted = joined.withColumn(
        "text", extract_text_udf("html", "fixed_blocks", "article_elements")
    )
    return unpack_passthrough_columns(
        extracted, "text", F.length("text").cast("long").alias("n_chars")
    )


def _extract_host() -> Column:
    return F.nullif(
        F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")
    ).alias("host")


def _extract_token_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct token per page. Page IDs are generated because input IDs may be null or duplicated."""
    column_names = [column.split()[0] for column in _OCCURRENCE_SCHEMA.split(",")]
    page_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for chunk in iter_chunk_slices(batch["html"], 1 << 20):
            rows = []
            for host, html in zip(
                batch["host"][chunk].to_pylist(), batch["html"][chunk].to_pylist()
            ):
                page_id += 1
                tokens = tokenize_page(html)
                counts = Counter(token.key for token in tokens)
                scale = _PARTS_PER_PAGE / max(tokens[0].prose, 1)
                for position, token in enumerate(tokens):
                    if count := counts.pop(token.key, 0):
                        parent_key = tokens[token.parent].key if position else -1
                        flags = (
                            token.text is None,
                            token.may_hold_article,
                            token.is_unlike_siblings,
                        )
                        prose_weights = round(scale * count * token.prose), round(
                            scale * tokens[0].prose
                        )
                        rows.append(
                            (
                                host,
                                page_id,
                                token.key,
                                parent_key,
                                position,
                                count,
                                *flags,
                                *prose_weights,
                            )
                        )
            yield pa.record_batch(dict(zip(column_names, map(list, zip(*rows)))))


def _build_template(frequent: pa.Table) -> pa.Table:
    tokens = {
        row["key"]: _FrequentToken(**row)
        for row in frequent.select(_FrequentToken._fields).to_pylist()
    }
    fixed_blocks = _find_fixed_blocks(tokens)
    fixed_prose = Counter()
    for block in fixed_blocks:
        ancestor_key = block.parent
        while ancestor_key in tokens:
            fixed_prose[ancestor_key] += block.prose
            ancestor_key = tokens[ancestor_key].parent
    fixed_prose_per_page = fixed_prose[_PAGE_KEY] / tokens[_PAGE_KEY].pages
    weighted_elements = {
        key: _WeightedElement(
            token.parent,
            token.is_unlike_siblings,
            token.prose - fixed_prose[key],
            token.page_prose - token.pages * fixed_prose_per_page,
        )
        for key, token in tokens.items()
        if token.is_element
    }
    article_elements = [
        tokens[key]
        for key in _find_dominant_elements(weighted_elements)
        if tokens[key].may_hold_article
    ]
    key_arrays = (
        pa.array([sorted(token.key for token in group)], pa.list_(pa.int64()))
        for group in (fixed_blocks, article_elements)
    )
    return pa.table(
        [frequent["host"][:1], *key_arrays],
        ["host", "fixed_blocks", "article_elements"],
    )


def _find_dominant_elements(elements: Mapping[int, _WeightedElement]) -> set[int]:
    children = defaultdict(list)
    for key, element in elements.items():
        children[element.parent].append((element.prose, key))
    dominant_keys = {
        key
        for key, element in elements.items()
        if element.prose > max(_DOMINANT_SHARE * element.page_prose, 0)
    }
    queue = list(dominant_keys)
    for key in queue:
        if children[key]:
            *siblings, (max_prose, largest_child) = sorted(children[key])
            sibling_prose = [prose for prose, _ in siblings]
            dominates_siblings = max_prose > _DOMINANT_LEAD * max(
                0, elements[key].prose - max_prose - sum(sibling_prose), *sibling_prose
            )
            if (
                dominates_siblings
                and elements[largest_child].is_unlike_siblings
                and largest_child not in dominant_keys
            ):
                dominant_keys.add(largest_child)
                queue.append(largest_child)
    return dominant_keys


def _find_fixed_blocks(tokens: dict[int, _FrequentToken]) -> list[_FrequentToken]:
    """Return the text blocks that belong to valid equivalence classes.

    Each class is grouped by parent element. A group is valid if it is consistently ordered and tied to
    markup in the same class: it contains an element, or its parent belongs to the class. This excludes
    lines that many articles merely have in common.
    """
    equivalence_classes = defaultdict(lambda: defaultdict(list))
    for token in tokens.values():
        equivalence_classes[token.vector][token.parent].append(token)
    fixed_blocks = []
    for vector, tokens_by_parent in equivalence_classes.items():
        blocks = [
            token
            for parent_key, siblings in tokens_by_parent.items()
            if any(token.is_element for token in siblings)
            or tokens[parent_key].vector == vector
            for token in siblings
            if token.is_ordered and not token.is_element
        ]
        # An optional class that makes up most of its pages' prose is a duplicated article, not template text.
        is_optional = vector != tokens[_PAGE_KEY].vector
        if blocks and not (
            is_optional
            and 2 * sum(block.prose for block in blocks) > blocks[0].page_prose
        ):
            fixed_blocks += blocks
    return fixed_blocks


def _extract_page_text(
    tokens: list[Token],
    fixed_blocks: Collection[int],
    article_elements: Collection[int],
) -> str:
    container_index = max(
        (index for index, token in enumerate(tokens) if token.key in article_elements),
        default=0,
    )
    if tokens[container_index].label in _ROOT_LABELS:
        # The template does not locate the article on this page, so fall back to the page's dominant element.
        fixed_blocks = fixed_blocks if article_elements else ()
        container_index = _find_dominant_page_element(tokens, fixed_blocks)

    is_content = [
        not (token.text is None or token.is_furniture or token.key in fixed_blocks)
        for token in tokens
    ]
    subtree_indices = {container_index}
    for index, token in enumerate(tokens[container_index + 1 :], container_index + 1):
        if token.parent in subtree_indices and not token.is_menu:
            subtree_indices.add(index)
    title_indices = [
        index
        for index, token in enumerate(tokens)
        if token.label == "h1" and is_content[index]
    ]
    start_index = container_index
    if subtree_indices.isdisjoint(title_indices):
        # The title often precedes the element that contains the article body.
        start_index = max(
            (
                index
                for index in title_indices
                if index < container_index and tokens[index].prose
            ),
            default=container_index,
        )
    article_indices = {
        start_index,
        *subtree_indices,
        *_find_related_article_tokens(tokens, is_content, container_index, start_index),
    }
    return "\n".join(
        tokens[index].text for index in sorted(article_indices) if is_content[index]
    )


def _find_related_article_tokens(
    tokens: list[Token], is_content: list[bool], container_index: int, start_index: int
) -> Iterator[int]:
    """Yield article token indices from siblings of the container or its ancestors, within the nearest ``article`` or ``main``."""
    path_child_by_ancestor = {}
    index = container_index
    while index and tokens[index].label not in ("article", "main"):
        path_child_by_ancestor[tokens[index].parent] = index
        index = tokens[index].parent
    if not path_child_by_ancestor:
        return
    root_by_index, subtrees = {}, defaultdict(list)
    for index, token in enumerate(tokens):
        if (
            token.parent in root_by_index
            or path_child_by_ancestor.get(token.parent, index) != index
        ) and not token.is_menu:
            root_by_index[index] = root_by_index.get(token.parent, index)
            subtrees[root_by_index[index]].append(index)
    for index, members in subtrees.items():
        sibling = tokens[index]
        content_labels = {
            tokens[member].label
            for member in members
            if is_content[member] and tokens[member].prose
        }
        is_intro = index < container_index and (
            members[-1] >= start_index or "p" in content_labels
        )
        is_under_title = (
            start_index < container_index < index
            and tokens[start_index].parent == sibling.parent
        )
        is_continuation = sibling.text is not None or (
            is_under_title and not _has_repeated_containers(tokens, members)
        )
        is_wrapped = tokens[sibling.parent].label not in _ROOT_LABELS
        is_similar = _are_similar_siblings(
            sibling, tokens[path_child_by_ancestor[sibling.parent]], is_wrapped
        )
        if content_labels and (
            is_intro
            or (is_continuation and is_wrapped)
            or is_similar
            or _has_article_markup(sibling)
        ):
            yield from members


def _has_repeated_containers(tokens: list[Token], subtree_indices: list[int]) -> bool:
    """Return whether a subtree has repeated containers, as in a list of comments or teasers."""
    return any(
        tokens[index].may_hold_article and not tokens[index].is_unlike_siblings
        for index in subtree_indices[1:]
    )


def _are_similar_siblings(left: Token, right: Token, is_wrapped: bool) -> bool:
    """Return whether two siblings have similar markup. Top-level divs with no id or class are too generic to match."""
    if left.label.startswith("section#") and right.label.startswith("section#"):
        return True
    return left.label == right.label and (is_wrapped or left.label != "div#.")


def _has_article_markup(token: Token) -> bool:
    return token.label == "p" or bool(
        _ARTICLE_NAME_PATTERN.search(token.label.partition("#")[2])
    )


def _find_dominant_page_element(
    tokens: list[Token], fixed_blocks: Collection[int]
) -> int:
    prose_weights = [
        0 if token.text is None or token.key in fixed_blocks else token.prose
        for token in tokens
    ]
    for index in range(len(tokens) - 1, 0, -1):
        prose_weights[tokens[index].parent] += prose_weights[index]
    weighted_elements = {
        index: _WeightedElement(
            token.parent,
            token.is_unlike_siblings,
            prose_weights[index],
            prose_weights[0],
        )
        for index, token in enumerate(tokens)
        if token.text is None
    }
    return max(
        (
            index
            for index in _find_dominant_elements(weighted_elements)
            if tokens[index].may_hold_article
        ),
        default=0,
    )
