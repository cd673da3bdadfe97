"""Extract a page's main text by removing the site template and other boilerplate.

Frequency counts miss boilerplate that varies by page, such as ads and user comments, and templates
of hosts with few pages. These are detected from markup instead. Articles may also quote the same
line, so a subtree inside an article counts as template only if nearly all the host's pages have it.
"""

import re
from collections.abc import Container, Iterable
from itertools import accumulate, groupby, pairwise

from remitlens.llm.html_tree import BLOCK_TAGS, Element, Page

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar social
    sponsor sponsored subscribe widget""".split()
)
_CONTAINER_TAGS = BLOCK_TAGS - {
    *"blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
}

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Minimum link count and link density for an element to be classified as a menu. A <div> that
# contains only link text is also treated as a menu.
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.7
# Article score weight for text under a recurring label, such as a comments heading.
_LABELLED_WEIGHT = 0.2


def get_block_subtrees(page: Page) -> list[Element]:
    """Return the block subtrees to count. Inline ones, like bold words, can recur in any article."""
    return [element for element in page.elements if element.tag in BLOCK_TAGS]


def extract_main_text(
    page: Page, recurring: Container[int], site_wide: Container[int]
) -> tuple[str, int]:
    """Return the main text and number of template characters removed, given the host's digests."""
    subtrees = get_block_subtrees(page)
    recurring_runs = _get_run_indices(
        element for element in subtrees if element.digest in recurring
    )
    site_wide_runs = _get_run_indices(
        element for element in subtrees if element.digest in site_wide
    )
    content_runs = set(range(len(page.runs))) - _find_boilerplate_runs(page)
    if content_runs <= site_wide_runs or (
        site_wide_runs
        and site_wide_runs
        & _find_runs_by_tag(page, "h1")
        & _find_runs_by_tag(page, "article")
    ):
        # The host's pages are duplicates or versions of the same article.
        site_wide_runs = set()
    content_runs -= site_wide_runs
    candidate_runs, article_runs = _find_article_runs(
        page, content_runs, recurring_runs
    )
    template_runs = site_wide_runs | (recurring_runs - article_runs)
    output_runs = (
        page.runs[index]
        for index in sorted((content_runs & candidate_runs) - template_runs)
    )
    blocks = (
        "".join(run.text for run in runs)
        for _, runs in groupby(output_runs, lambda run: run.block)
    )
    text = "\n".join(" ".join(block.split()) for block in blocks)
    return text, sum(len(page.runs[index].text) for index in template_runs)


class _PrefixSums:
    """Prefix sums of per-run values. Call with an element to get the total over its runs."""

    def __init__(self, values: Iterable[int]):
        self._before = [0, *accumulate(values)]
        self.overall = self._before[-1]

    def __call__(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.start]


def _get_run_indices(elements: Iterable[Element]) -> set[int]:
    indices, max_stop = set(), 0
    for element in elements:
        indices.update(range(max(element.start, max_stop), element.stop))
        max_stop = max(max_stop, element.stop)
    return indices


def _build_char_prefix_sums(page: Page, run_indices: Container[int]) -> _PrefixSums:
    return _PrefixSums(
        len(run.text) if index in run_indices else 0
        for index, run in enumerate(page.runs)
    )


def _find_runs_by_tag(page: Page, *tags: str) -> set[int]:
    return _get_run_indices(element for element in page.elements if element.tag in tags)


def _find_boilerplate_runs(page: Page) -> set[int]:
    char_counts = _PrefixSums(len(run.text) for run in page.runs)
    link_counts = _PrefixSums(run.in_link for run in page.runs)
    link_chars = _PrefixSums(len(run.text) * run.in_link for run in page.runs)
    article_runs = _find_runs_by_tag(page, "article", "main")
    headline_runs = _find_runs_by_tag(page, "h1")
    main_chars = _build_char_prefix_sums(page, _find_runs_by_tag(page, "main"))
    headline_chars = _build_char_prefix_sums(page, headline_runs)
    article_headline_chars = _build_char_prefix_sums(page, article_runs & headline_runs)

    def is_menu(element: Element) -> bool:
        if not (num_links := link_counts(element)) or headline_chars(element):
            return False
        link_density = link_chars(element) / char_counts(element)
        if num_links < _MENU_LINKS:
            return element.tag == "div" and link_density == 1
        is_article_paragraph = element.tag == "p" and element.start in article_runs
        return link_density >= _MENU_LINK_SHARE and not is_article_paragraph

    def has_boilerplate_markup(element: Element) -> bool:
        words = (
            _extract_attribute_words(element.attributes)
            if element.attributes
            else set()
        )
        if (
            element.tag == "header" or "header" in words
        ) and element.start not in article_runs:
            return True
        return (
            element.tag in _BOILERPLATE_TAGS
            or "hidden" in words
            or bool(words & _BOILERPLATE_KEYWORDS)
        )

    def wraps_article(element: Element) -> bool:
        """Check for a layout wrapper such as <div class="with-sidebar">, regardless of its name."""
        contains_most_text = 2 * char_counts(element) > char_counts.overall
        contains_main = 0 < main_chars(element) == main_chars.overall
        return (
            contains_main
            or article_headline_chars(element) > 0
            or (contains_most_text and headline_chars(element) > 0)
        )

    return _get_run_indices(
        element
        for element in page.elements
        if element.tag not in ("", "html", "body")
        and (is_menu(element) or has_boilerplate_markup(element))
        and not wraps_article(element)
    )


def _extract_attribute_words(attributes: str) -> set[str]:
    """Return the words in an element's class, id and role, plus `hidden` if it isn't visible."""
    words = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words.update(
                word.lower()
                for word in _IDENTIFIER_WORD_PATTERN.findall(value)
                if word != "hidden"
            )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            words.add("hidden")
    return words


def _find_article_runs(
    page: Page, content_runs: set[int], recurring_runs: set[int]
) -> tuple[set[int], set[int]]:
    """Return the indices of candidate article runs and of definite article runs."""
    char_counts = _build_char_prefix_sums(page, content_runs)
    content_elements = [element for element in page.elements if char_counts(element)]
    headlines = [element for element in content_elements if element.tag == "h1"]
    main_runs = _find_runs_by_tag(page, "main") & content_runs
    if articles := [
        element for element in content_elements if element.tag == "article"
    ]:
        article_runs = _find_primary_article_runs(
            articles,
            _build_char_prefix_sums(page, _get_run_indices(headlines)),
            char_counts,
        )
        article_runs |= main_runs & _get_run_indices(headlines[:1])
        return article_runs, article_runs
    if main_runs:
        return main_runs, main_runs
    return (
        _infer_article_runs(content_elements, char_counts, recurring_runs)
        if content_elements
        else (set(), set())
    )


def _infer_article_runs(
    elements: list[Element], char_counts: _PrefixSums, recurring_runs: set[int]
) -> tuple[set[int], set[int]]:
    """Infer the article from the container with the most direct text, starting at its headline."""
    root = elements[0]
    containers = [
        root,
        *(element for element in elements if element.tag in _CONTAINER_TAGS),
    ]
    sections = [element for element in containers if element.tag in ("div", "section")]
    headlines = [element for element in elements if element.tag == "h1"]
    headline_start = headlines[0].start if headlines else 0
    labelled_sections = [
        section
        for section in sections
        if section.start in recurring_runs and section.start > headline_start
    ]
    labelled_runs = _get_run_indices(labelled_sections)
    scores = [
        (
            container.stop > headline_start,
            direct_chars
            * (_LABELLED_WEIGHT if container.start in labelled_runs else 1),
        )
        for container, direct_chars in zip(
            containers, _count_direct_chars(containers, char_counts)
        )
    ]
    body, *later_containers = containers[scores.index(max(scores)) :]

    # Treat sections after the body's last paragraph as boilerplate (e.g. comments) if they have
    # nested sections or a recurring label.
    last_direct_run = max(_get_run_indices([body]) - _get_run_indices(later_containers))
    parent_sections = [
        section
        for section, next_section in pairwise(sections)
        if next_section.start < section.stop
    ]
    trailing_runs = set().union(
        *(
            _get_run_indices(
                section for section in group if section.start > last_direct_run
            )
            for group in (parent_sections, labelled_sections)
        )
    )

    start, scope = body.start, root
    if headlines := [headline for headline in headlines if headline.start < body.stop]:
        start = min(headlines[-1].start, start)
        scope = [
            element
            for element in elements
            if element.start <= start and element.stop >= body.stop
        ][-1]
    return (
        _get_run_indices([scope]) - trailing_runs,
        set(range(start, body.stop)) - trailing_runs,
    )


def _find_primary_article_runs(
    articles: list[Element], headline_chars: _PrefixSums, char_counts: _PrefixSums
) -> set[int]:
    """Return the runs of the longest <article> with a headline, or of all articles if none has one.

    Sibling articles are treated as teasers. Nested articles are treated as comments unless they
    contain at least half of the primary article's text.
    """
    primary = max(
        articles,
        key=lambda article: (headline_chars(article) > 0, char_counts(article)),
    )
    if not headline_chars(primary):
        return _get_run_indices(articles)
    short_articles = (
        article
        for article in articles
        if 2 * char_counts(article) < char_counts(primary)
    )
    return _get_run_indices([primary]) - _get_run_indices(short_articles)


def _count_direct_chars(
    containers: list[Element], char_counts: _PrefixSums
) -> list[int]:
    """Count the characters in each container, excluding those in nested containers."""
    direct_chars = [char_counts(container) for container in containers]
    parents = []
    for index, container in enumerate(containers):
        while parents and containers[parents[-1]].stop <= container.start:
            parents.pop()
        if parents:
            direct_chars[parents[-1]] -= char_counts(container)
        parents.append(index)
    return direct_chars
