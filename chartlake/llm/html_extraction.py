"""Extract a web page's article text using tag-path ratios (based on Wu et al., CIKM 2013).

Article blocks share a few root-to-leaf tag paths, which contain long, punctuated text; menus,
notices and comments are short or unpunctuated. Text length and punctuation are summed per path and
combined into one score. Scores are smoothed over neighbouring paths, so that headings, lists and
tables inherit the score of the surrounding paragraphs, and then compared with a threshold. Text
that the markup identifies as boilerplate is excluded from scoring.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import map_texts
from chartlake.llm.frames import with_struct_fields
from chartlake.llm.html_blocks import BLOCK_TAGS, HEADINGS, Block, Element, parse
from chartlake.llm.html_markup import Markup, parse_markup

# A path is content if its smoothed score reaches this fraction of the page's best score.
THRESHOLD = 0.5
# Score decay factors for each step up or down the path tree.
_STEP_UP, _STEP_DOWN = 0.3, 0.97
# Score multipliers inside the sole article or main element, and inside the headline's container.
_LANDMARK_WEIGHT, _HEADLINE_WEIGHT = 100, 4
_SERIES_WEIGHT = 0.6
_MAX_LINK_DENSITY = 0.6
_MIN_ARTICLE_CHARS = 200
_REGION_DEPTH = 3

# Elements that structure a text, as opposed to layout containers.
_TEXT_STRUCTURE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt header hgroup li ol p pre ul".split()
)
_PUNCTUATION = ".,;:!?。，、；：！？،؟।"


@dataclass(eq=False)
class _Path:
    """A tag path and its block statistics. Character counts are keyed by parent element."""

    parent: "_Path | None"
    tag: str
    depth: int
    in_article: bool = False
    is_named: bool = False
    weight: float = 1.0
    leaves: int = 0
    blocks: int = 0
    punctuation: int = 0
    characters: Counter = field(default_factory=Counter)
    linked: Counter = field(default_factory=Counter)
    score: float = 0.0

    @property
    def is_part(self) -> bool:
        """Whether this is text structure, not a container. Repeated leaf divs count as paragraphs."""
        return self.tag in _TEXT_STRUCTURE_TAGS or self.tag == "div" and self.leaves > 1


class _ElementContext(NamedTuple):
    """An element's tag path and flags, including those inherited from its ancestors."""

    path: _Path
    is_excluded: bool = False
    in_link: bool = False
    in_article: bool = False
    in_main: bool = False


class _TextBlock(NamedTuple):
    path: _Path
    holder: Element | None
    text: str


def extract_articles(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``text``, the main content of ``html``, and ``n_chars``, its length in code points.

    Null or empty HTML, or a page without an article, yields empty text. Each page is processed
    independently and in full, with no shuffle, so duplicate rows yield the same text and empty
    input yields no rows. Existing ``text`` or ``n_chars`` columns are replaced.
    """

    def extract_batch(batch: list[bytes]) -> dict:
        decoded = (html.decode("utf-8-sig", errors="replace") for html in batch)
        return {"text": [extract_main_text(html, threshold) for html in decoded]}

    extracted_df = with_struct_fields(
        pages, map_texts("html", extract_batch, "text string")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the article text, one block per line, with entities decoded and whitespace collapsed."""
    elements, blocks = parse(html)
    contexts, paths = _build_contexts(elements, blocks)
    text_blocks = _accumulate_path_stats(blocks, contexts)
    headline_path = next(
        (block.path for block in text_blocks if block.path.tag == "h1"), None
    )
    if headline_path:
        _get_container_path(headline_path).weight *= _HEADLINE_WEIGHT
    _score_paths(paths)
    best_path = max(paths, key=lambda path: path.score)
    _smooth_scores(paths, best_path)
    if headline_path and _get_container_path(headline_path) in _get_path_and_ancestors(
        best_path
    ):
        headline_path.score = best_path.score
    return "\n".join(
        block.text
        for block in text_blocks
        if _is_content(block, threshold * best_path.score)
    )


def _build_contexts(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[_ElementContext], list[_Path]]:
    """Return each element's context and the page's tag paths, with parents before children."""
    start_tags = [(element.tag, element.attributes) for element in elements]
    markup_by_start_tag = {
        start_tag: parse_markup(*start_tag) for start_tag in set(start_tags)
    }
    markups = [markup_by_start_tag[start_tag] for start_tag in start_tags]
    wrappers = _find_article_wrappers(elements, markups, blocks)
    block_parents = {
        element.parent for element in elements if element.tag in BLOCK_TAGS
    }
    root = _Path(None, "", 0)
    contexts = [_ElementContext(root)]
    paths = {None: root}
    for element, markup in zip(elements[1:], markups[1:], strict=True):
        parent_ctx = contexts[element.parent.number]
        path = parent_ctx.path
        in_landmark = parent_ctx.in_article or parent_ctx.in_main
        if element.tag in BLOCK_TAGS:
            segment_key = _get_path_segment_key(
                element, markup, path, element in block_parents
            )
            enters_main = markup.is_main and not in_landmark
            is_landmark = enters_main or markup.is_article and not parent_ctx.in_article
            if (key := (path, element.tag, segment_key, is_landmark)) not in paths:
                paths[key] = _Path(
                    path, element.tag, path.depth + 1, parent_ctx.in_article
                )
                paths[key].is_named = bool(markup.style_class or markup.identifier)
                paths[key].weight = _LANDMARK_WEIGHT if is_landmark else 1
            path = paths[key]
            path.leaves += element not in block_parents
        # Keep an article's own header, which holds its headline. Treat nested articles as comments.
        boilerplate_markers = (
            markup.furniture - {"header"} if in_landmark else markup.furniture
        )
        is_boilerplate = (
            bool(boilerplate_markers) or markup.is_article and parent_ctx.in_article
        )
        contexts.append(
            _ElementContext(
                path,
                parent_ctx.is_excluded
                or markup.is_hidden
                or is_boilerplate
                and element not in wrappers,
                parent_ctx.in_link or markup.is_link,
                parent_ctx.in_article or markup.is_article,
                parent_ctx.in_main or markup.is_main,
            )
        )
    # With several article elements, most are teasers or comments, so drop their landmark weight.
    included = (
        pair for pair in zip(markups, contexts, strict=True) if not pair[1].is_excluded
    )
    if (
        len(
            article_paths := [
                context.path for markup, context in included if markup.is_article
            ]
        )
        > 1
    ):
        for path in article_paths:
            path.weight = 1
    return contexts, list(paths.values())


def _get_path_segment_key(
    element: Element, markup: Markup, parent_path: _Path, has_block_children: bool
) -> str | int:
    """Return the key that distinguishes an element's path segment from same-tag siblings.

    The key is its class, or a container's id. Articles and unnamed regions are keyed by position.
    """
    if markup.is_article:
        return element.number
    if markup.style_class or element.tag not in ("div", "td"):
        return markup.style_class
    if parent_path.tag == "body":
        return element.number
    is_region = (
        element.tag == "td"
        or parent_path.depth <= _REGION_DEPTH
        and not parent_path.is_named
    )
    return (
        markup.identifier or (element.number if is_region else "")
        if has_block_children
        else ""
    )


def _find_article_wrappers(
    elements: list[Element], markups: list[Markup], blocks: list[Block]
) -> set[Element]:
    """Find the elements that must contain the article, even if they are marked as boilerplate.

    They contain the main element or a headline plus most of the text, or are page-wide forms.
    """
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.element] += sum(
            len(fragment) for _, fragment in block.pieces
        )
    main_ancestors = {
        element for element in elements if markups[element.number].is_main
    }
    headline_ancestors = {element for element in elements if element.tag == "h1"}
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        for ancestors in (main_ancestors, headline_ancestors):
            if element in ancestors:
                ancestors.add(element.parent)
    page_length = text_lengths[elements[0]]
    forms = (element for element in elements if element.tag == "form")
    return main_ancestors.union(
        (
            node
            for node in headline_ancestors
            if text_lengths[node] >= max(0.5 * page_length, _MIN_ARTICLE_CHARS)
        ),
        (
            form
            for form in forms
            if text_lengths[form] >= max(0.9 * page_length, _MIN_ARTICLE_CHARS)
        ),
    )


def _accumulate_path_stats(
    blocks: list[Block], contexts: list[_ElementContext]
) -> list[_TextBlock]:
    """Add each block to its path's statistics and return the blocks with text left after filtering."""
    text_blocks = []
    for block in blocks:
        fragments, link_chars = [], 0
        for element, fragment in block.pieces:
            if not (context := contexts[element.number]).is_excluded:
                fragments.append(fragment)
                link_chars += len(fragment.strip()) + 1 if context.in_link else 0
        if text := " ".join("".join(fragments).split()):
            path = contexts[block.element.number].path
            parent = block.element.parent
            path.blocks += 1
            path.punctuation += sum(map(text.count, _PUNCTUATION))
            path.characters[parent] += len(text)
            path.linked[parent] += min(link_chars, len(text))
            text_blocks.append(_TextBlock(path, parent, text))
    return text_blocks


def _score_paths(paths: list[_Path]) -> None:
    """Score paths by the geometric mean of four ratios: text and punctuation, per block and parent.

    An article has many long blocks under one parent element, whereas each comment has its own.
    """
    for path in paths:
        path.weight *= path.parent.weight if path.parent else 1
        if path.blocks:
            product = (path.characters.total() - path.linked.total()) * (
                path.punctuation + 1
            )
            per_block = product / path.blocks**2
            per_parent = product / len(path.characters) ** 2
            path.score = path.weight * (per_block * per_parent) ** 0.25


def _smooth_scores(paths: list[_Path], best_path: _Path) -> None:
    """Blend each path's score with the score propagated from the best path.

    Paths in the text flow get at least the propagated score. A separate div is often an inset, and
    a series of small divs a list of comments or teasers, so their own scores get equal weight.
    """
    best_ancestors = _get_path_and_ancestors(best_path)
    propagated = _propagate_best_score(paths, best_path)
    paths_by_container = defaultdict(list)
    for path in (candidate for candidate in paths if candidate.blocks):
        path.score = (path.score * propagated[path]) ** 0.5
        container = (
            path
            if path.tag == "div" and best_path.tag != "div"
            else _get_container_path(path)
        )
        if container.tag != "div" or container in best_ancestors or path.tag == "h1":
            path.score = max(path.score, propagated[path])
        else:
            is_series = len(path.characters) >= max(2, path.blocks / 2)
            path.score *= _SERIES_WEIGHT if is_series else 1
            paths_by_container[container].append(path)
    for group in paths_by_container.values():
        max_score = max(path.score for path in group)
        for path in group:
            path.score = max_score


def _propagate_best_score(paths: list[_Path], best_path: _Path) -> dict[_Path, float]:
    """Propagate the best score to every path, decaying it with the steps up and down the tree."""
    scores = {best_path: best_path.score}
    path = best_path
    is_repeated = len(best_path.characters) > 1
    article_path = _get_container_path(best_path)
    while parent := path.parent:
        is_section = is_repeated and path is article_path and parent.tag != "body"
        is_same_text = path.is_part or path.in_article or is_section
        scores[parent], path = scores[path] * (1 if is_same_text else _STEP_UP), parent
    for path in paths:
        if path not in scores:
            scores[path] = _STEP_DOWN * scores[path.parent]
    return scores


def _get_container_path(path: _Path) -> _Path:
    while path.is_part:
        path = path.parent
    return path


def _get_path_and_ancestors(path: _Path | None) -> set[_Path]:
    """Return the path and all of its ancestors."""
    ancestors = set()
    while path:
        ancestors.add(path)
        path = path.parent
    return ancestors


def _is_content(block: _TextBlock, cutoff: float) -> bool:
    path = block.path
    is_link_heavy = (
        path.linked[block.holder] > _MAX_LINK_DENSITY * path.characters[block.holder]
    )
    return 0 < cutoff <= path.score and (path.tag in HEADINGS or not is_link_heavy)
