"""Node features for the extraction model: markup, text share, link density and position on the page."""

import numpy as np

from reeltrack.llm.html.dom import HINTS, ROOT, TEXT, Forest

# Tags grouped by semantic role. All others are treated as plain containers.
_TAG_GROUPS = {
    "plain": "",
    "root": ROOT,
    "text": TEXT,
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form",
    "control": "audio button canvas input label legend object option select svg video",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "figure": "figure figcaption",
}
_BOILERPLATE_TAGS = ("menu", "header", "footer", "aside", "form", "control")
_GROUP_OF_TAG = {
    tag: group_id
    for group_id, tags in enumerate(_TAG_GROUPS.values())
    for tag in tags.split()
}

_LENGTH_THRESHOLDS = (0, 15, 40, 100, 250)
_RATIO_THRESHOLDS = (0.05, 0.25, 0.5, 0.8, 0.97)


def node_features(forest: Forest) -> np.ndarray:
    """Build a binary feature matrix with one row per node. No feature depends on the language of the text."""
    groups = np.array([_GROUP_OF_TAG.get(tag, 0) for tag in forest.tag])
    tag = {name: groups == group_id for group_id, name in enumerate(_TAG_GROUPS)}
    hint = {name: forest.hints & bit > 0 for name, bit in HINTS.items()}
    root = forest.roots[forest.page]
    parent = np.maximum(forest.parent, 0)

    own_chars = np.array([len(text.strip()) for text in forest.text])
    chars = forest.subtree_sums(own_chars)
    unlinked_chars = np.maximum(own_chars - forest.linked, 0)
    link_density = forest.subtree_sums(forest.linked) / np.maximum(chars, 1)
    is_headline = tag["headline"] & (link_density < 0.5)
    has_headline = _subtree_contains(forest, is_headline)
    is_teaser = (
        tag["article"]
        & _subtree_contains(forest, tag["heading"] & (link_density > 0.5))
        & ~has_headline
    )
    is_teaser &= np.bincount(parent[is_teaser], minlength=len(parent))[parent] > 1

    # Treat a node as boilerplate if its markup suggests so, unless it wraps the whole article.
    maybe_boilerplate = (
        (forest.hints & ~HINTS["content"] > 0)
        | is_teaser
        | np.any([tag[name] for name in _BOILERPLATE_TAGS], 0)
    )
    maybe_content = (tag["article"] | tag["main"] | hint["content"]) & (chars > 0)
    page_has_clear_content = _subtree_contains(
        forest, (is_headline | maybe_content) & ~forest.within(maybe_boilerplate)
    )[root]
    has_fallback_content = (
        _subtree_contains(forest, is_headline | maybe_content)
        & (_subtree_fraction(forest, unlinked_chars) > 0.5)
        & ~page_has_clear_content
    )
    wraps_article = has_fallback_content | _subtree_contains(
        forest, tag["main"] | (tag["article"] & has_headline)
    )
    in_boilerplate = forest.within(maybe_boilerplate & ~wraps_article)

    prose_chars = np.where(in_boilerplate, 0, unlinked_chars)
    prose_fraction = _subtree_fraction(forest, prose_chars)
    is_content = (
        maybe_content
        & (tag["article"] | tag["main"] | (prose_fraction > 0.3))
        & ~in_boilerplate
    )
    in_content = forest.within(is_content)
    has_content = _subtree_contains(forest, is_content)

    # The body has the most prose directly in its blocks; the article is the deepest node containing body and title.
    is_body = _is_page_max(
        forest,
        np.bincount(_find_containers(forest, chars > 0), prose_chars, len(parent)),
    )
    in_body = forest.within(is_body & ~tag["root"])
    has_body = _subtree_contains(forest, is_body)
    is_title = is_headline & ~in_boilerplate
    has_title = _subtree_contains(forest, is_title)
    is_article = _is_page_max(forest, (has_body & has_title) * (forest.depth + 1))
    in_article = forest.within(is_article & ~tag["root"])
    is_title_section = _is_page_max(
        forest,
        (has_title & _subtree_contains(forest, prose_chars * ~is_title[parent]))
        * (forest.depth + 1),
    )
    in_title_section = forest.within(is_title_section & ~tag["root"])
    precedes_body = ((is_body | is_content) & ~tag["root"])[
        _node_after_subtree(forest)
    ] & ~tag["root"][parent]
    is_title_header = (
        (tag["header"] | hint["header"])
        & has_headline
        & (in_content | in_body | precedes_body)
    )
    is_excluded = maybe_boilerplate & ~wraps_article & ~is_title_header

    regions = [
        in_content,
        in_body,
        in_article,
        in_title_section,
        forest.within(is_content & (tag["article"] | tag["main"])),
    ]
    outside_regions = ~np.any(regions, axis=0) & ~has_body & ~has_title & ~is_body[root]
    columns = [
        *tag.values(),
        *(
            outside_regions,
            outside_regions & tag["table"],
            outside_regions & has_headline,
            has_body & tag["table"],
        ),
        *(flags & ~wraps_article & ~is_title_header for flags in hint.values()),
        *(chars > threshold for threshold in _LENGTH_THRESHOLDS),
        *(own_chars > threshold for threshold in _LENGTH_THRESHOLDS),
        *(link_density > threshold for threshold in _RATIO_THRESHOLDS),
        *(prose_fraction > threshold for threshold in _RATIO_THRESHOLDS),
        *(
            wraps_article,
            maybe_boilerplate & wraps_article,
            is_excluded,
            forest.within(is_excluded),
            has_headline,
        ),
        *(
            is_title_header,
            forest.within(is_title_header),
            _subtree_contains(forest, tag["control"]) & ~has_body,
        ),
        *(is_content, has_content, has_content[root] & ~in_content & ~has_content),
        *(is_body, has_body, is_title, has_title, is_article, is_title_section),
        *(region & ~in_boilerplate for region in regions),
        forest.within(tag["article"] & (has_body | has_headline)) & ~in_boilerplate,
        has_title[root] & ~forest.within(is_article) & ~has_title,
        has_title[root] & ~forest.within(is_title_section) & ~has_title,
        forest.within((tag["paragraph"] | tag["heading"]) & is_body[parent])
        & ~in_boilerplate,
        _subtree_contains(forest, _is_page_max(forest, prose_chars)),
        has_title[root] & ~_at_or_after(forest, is_title) & ~has_title,
        _at_or_after(forest, is_body) & ~forest.within(is_body),
        _at_or_after(forest, is_body)
        & ~forest.within(is_body)
        & ~in_article
        & ~in_content,
    ]
    return np.array(columns).T.astype(np.float32)


def _subtree_contains(forest: Forest, flags: np.ndarray) -> np.ndarray:
    return forest.subtree_sums(flags) > 0


def _subtree_fraction(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Return each node's subtree sum as a fraction of its page's total."""
    sums = forest.subtree_sums(values)
    return sums / np.maximum(sums[forest.roots[forest.page]], 1)


def _node_after_subtree(forest: Forest) -> np.ndarray:
    """Return the index of the first node after each subtree. At the end of a page, this is a root."""
    n_nodes = len(forest.parent)
    return (
        np.arange(n_nodes) + forest.subtree_sums(np.ones(n_nodes)).astype(int)
    ) % n_nodes


def _find_containers(forest: Forest, has_text: np.ndarray) -> np.ndarray:
    """Return each node's nearest ancestor with text in multiple children, falling back to its root."""
    is_branching = (
        np.bincount(
            forest.parent[has_text & (forest.parent >= 0)], minlength=len(has_text)
        )
        > 1
    )
    containers = forest.roots[forest.page]
    for nodes in forest.levels:
        parents = forest.parent[nodes]
        containers[nodes] = np.where(
            is_branching[parents], parents, containers[parents]
        )
    return containers


def _is_page_max(forest: Forest, scores: np.ndarray) -> np.ndarray:
    return (scores > 0) & (
        scores == np.maximum.reduceat(scores, forest.roots)[forest.page]
    )


def _at_or_after(forest: Forest, flags: np.ndarray) -> np.ndarray:
    running_count = np.cumsum(flags)
    return running_count > (running_count - flags)[forest.roots][forest.page]
