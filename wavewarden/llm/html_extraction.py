"""Extract the main text of web pages by scoring their element trees.

1. Remove boilerplate identified by tag, role, class or id. Also remove repeated sibling posts,
   which catches reader comments that have no identifying class or id.
2. Score each remaining block by length and comma count, and propagate the score to its ancestors.
3. Discount each element's score by its link density.
4. Keep the highest-scoring container and the siblings that continue it.

Pages are independent, so this is one pass without a shuffle, linear in the size of each page.
"""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, make_valid_utf8

from wavewarden.llm.batches import map_batches
from wavewarden.llm.corpus import text_or_empty
from wavewarden.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Block, Element, parse

# Tags, ARIA roles, and words in class or id names that identify boilerplate or article content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_STORY_WORDS = {"article", "entry", "post", "story"}
_ARTICLE_WORDS = _STORY_WORDS | {"content", "main"}
# A name such as `has-sidebar` or `tag-social` describes the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_COMMAS = ",\N{ARABIC COMMA}\N{IDEOGRAPHIC COMMA}\N{FULLWIDTH COMMA}"
_SHORT_BLOCK_CHARS = 25
_BYLINE_CHARS = 50
_STORY_CHARS = 100
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_TAG_BONUSES = {"article": 30, "main": 15}
_NAME_BONUS = 10
_TITLE_FACTOR = 1.5
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 5
_MENU_LINK_DENSITY = 0.5
# Elements that are part of an article's flow, rather than a region of the page.
_FLOW_TAGS = PARAGRAPH_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "header",
    "hgroup",
    "ol",
    "table",
    "ul",
}
_NON_POST_TAGS = (_FLOW_TAGS | {"tbody", "thead", "tr"}) - {"li"}
_GENERIC_SIGNATURES = {("div", None), ("td", None), ("tr", None)}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space.
    `n_chars` counts code points. Returns one row per input row regardless of id; other columns are
    ignored. The text is empty for null, empty and boilerplate-only pages.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html) for html in batch["html"].to_pylist()]
        return batch.append_column("text", pa.array(texts, pa.string()))

    html_df = pages.select(
        "page_id", "url", make_valid_utf8(text_or_empty("html")).alias("html")
    )
    articles = map_batches(
        html_df, extract_batch, "page_id long, url string, text string"
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    elements, blocks = parse(html)
    page = _Page(elements, blocks)
    page = page.without(page.furniture())
    page = page.without(page.comments())
    scores = page.scores()
    if not any(scores.values()):
        return ""
    article_elements = page.article(scores)
    return " ".join(
        text for block, text in page.texts if block.owner in article_elements
    )


class _Page:
    """A page's non-empty text blocks, with statistics aggregated over each element's subtree."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self.elements = elements
        self.texts = [(block, text) for block in blocks if (text := block.text)]
        chars, link_chars = Counter(), Counter()
        for block, text in self.texts:
            link_length = sum(
                len(fragment.strip())
                for element, fragment in block.pieces
                if element.is_link
            )
            chars[block.owner] += len(text)
            link_chars[block.owner] += min(link_length, len(text))
        self.chars, link_chars = self._summed_up(chars), self._summed_up(link_chars)
        self.link_density = {
            element: link_chars[element] / n for element, n in self.chars.items()
        }
        self.titles = self._summed_up(Counter(e for e in elements if e.tag == "h1"))

    def without(self, excluded: set[Element]) -> "_Page":
        """Return the page without the given elements and their descendants."""
        if not excluded:
            return self
        for element in self.elements:
            if element.parent in excluded:
                excluded.add(element)
        blocks = [
            block.without(excluded)
            for block, _ in self.texts
            if block.owner not in excluded
        ]
        return _Page(
            [element for element in self.elements if element not in excluded], blocks
        )

    def furniture(self) -> set[Element]:
        root, *elements = self.elements
        main_counts, article_counts = (
            self._summed_up(Counter(e for e in elements if e.tag == tag))
            for tag in ("main", "article")
        )
        boilerplate = set()
        in_article = set()
        in_code = set()
        for element in elements:
            tag, parent, has_title = element.tag, element.parent, element in self.titles
            if tag in ("code", "pre") or parent in in_code:
                in_code.add(element)
                continue
            words = _name_words(element)
            if (
                tag in _TAG_BONUSES
                or parent in in_article
                or not _STORY_WORDS.isdisjoint(words)
            ):
                in_article.add(element)
            markers = _BOILERPLATE_WORDS.intersection(words) | ({tag} & {"form"})
            # A form or misleadingly named element may wrap the whole page or the article's title.
            text_ratio = self.chars[element] / max(self.chars[root], 1)
            is_wrapper = (
                element in main_counts
                or (has_title and (text_ratio > 0.5 or element in in_article))
                or (
                    markers == {"sidebar"}
                    and text_ratio > 0.5
                    and article_counts[element] == 1
                )
                or (
                    markers == {"form"}
                    and text_ratio > 0.9
                    and self.link_density[element] > 0
                )
                or (
                    markers == {"header"}
                    and tag in HEADING_TAGS
                    and element in in_article
                )
            )
            if (
                tag in _BOILERPLATE_TAGS
                or element.attributes.get("role") in _BOILERPLATE_ROLES
                or (tag == "header" and element not in in_article)
                or (
                    parent.tag == "header" and tag not in HEADING_TAGS and not has_title
                )
                or (markers and not is_wrapper)
            ):
                boilerplate.add(element)
        return boilerplate

    def comments(self) -> set[Element]:
        """Find reader comments: repeated sibling posts with the same tag and class.

        A post qualifies if it has an attribution, is outside the story, or is an article nested in
        it. Returns an empty set if the page has no other prose, as the posts are then its content.
        """
        story_elements, in_article = self._story(), set()
        posts = {
            post
            for post, byline in self._posts().items()
            if (story_elements and post not in story_elements)
            or (post.tag != "li" and _has_attribution(byline))
        }
        for element in self.elements:
            is_article = element.tag == "article"
            is_nested = element.parent in in_article
            if is_nested or (is_article and element in story_elements):
                in_article.add(element)
            if is_nested and is_article and element not in self.titles:
                posts.add(element)
        group_sizes = Counter((post.parent, _element_signature(post)) for post in posts)
        posts = {
            post
            for post in posts
            if group_sizes[post.parent, _element_signature(post)] > 1
        }
        return posts if posts and self.without(set(posts)).has_prose() else set()

    def has_prose(self) -> bool:
        """Check for enough non-heading, non-link text and a container with a high enough score."""
        prose_chars = sum(
            len(text) * (1 - self.link_density[block.owner])
            for block, text in self.texts
            if block.owner.tag not in HEADING_TAGS
        )
        return (
            prose_chars >= _SHORT_BLOCK_CHARS
            and max(self.scores().values()) >= _SIBLING_POINTS
        )

    def scores(self) -> Counter:
        raw_scores = Counter()
        for block, text in self.texts:
            _propagate_score(block.owner, text, raw_scores)
        for container in {
            e.parent.block for e in self.elements if e.tag == "h1"
        } & raw_scores.keys():
            raw_scores[container] *= _TITLE_FACTOR
        return Counter(
            {
                e: (n + _bonus(e)) * (1 - self.link_density[e])
                for e, n in raw_scores.items()
            }
        )

    def article(self, scores: Counter) -> set[Element]:
        """Select the best container and the siblings that continue it, excluding nested menus."""
        top = max(scores, key=scores.get)
        best = _expand_container(top, self.chars)
        min_score = max(_SIBLING_POINTS, _SIBLING_SHARE * scores[top])
        posts = [post for post in self._posts() if post.tag != "li"]
        post_chars = self._summed_up(
            Counter({post: self.chars[post] for post in posts})
        )
        high_score_counts = self._summed_up(
            Counter(e for e in scores if scores[e] >= min_score)
        )
        selected = {best, *self._detached_title(best)}
        for element in filter(self.chars.get, self.elements):
            is_menu = self.link_density[element] > _MENU_LINK_DENSITY
            if element.parent in selected:
                is_short_cell = (
                    element.tag in ("td", "th")
                    and self.chars[element] < _SHORT_BLOCK_CHARS
                )
                if element.tag in PARAGRAPH_TAGS or is_short_cell or not is_menu:
                    selected.add(element)
            elif (
                element.parent is best.parent
                and 2 * post_chars[element] <= self.chars[element]
            ):
                if not is_menu and _is_article_continuation(
                    element, best, element in high_score_counts
                ):
                    selected.add(element)
        return selected

    def _story(self) -> set[Element]:
        """Return the innermost containers with a title and enough prose, and their descendants."""
        title_chars = self._summed_up(
            Counter(
                {title: self.chars[title] for title in self.titles if title.tag == "h1"}
            )
        )
        containers = {
            element
            for element, n in title_chars.items()
            if n
            and self.chars[element] * (1 - self.link_density[element]) - n
            >= _STORY_CHARS
        }
        story_elements = containers - {container.parent for container in containers}
        for element in self.elements:
            if element.parent in story_elements:
                story_elements.add(element)
        return story_elements

    def _detached_title(self, best: Element) -> list[Element]:
        """Find a title-only sibling of an untitled `best`, if their region has no other text."""
        region = best.parent
        if (
            best in self.titles
            or region is None
            or region.tag in ("#root", "html", "body")
        ):
            return []
        other_chars = self.chars[region] - self.chars[best]
        if not any(
            title.tag == "h1" and self.chars[title] == other_chars
            for title in self.titles
        ):
            return []
        return [element for element in self.titles if element.parent is region]

    def _posts(self) -> dict[Element, Block]:
        """Map each untitled prose container that starts with a short byline to that byline."""
        posts, visited = {}, set()
        for block, text in self.texts:
            node = block.owner
            is_byline = (
                len(text) < _BYLINE_CHARS
                and node.tag not in HEADING_TAGS
                and text[-1] not in ".!?"
            )
            while node is not None and node not in visited:
                if (
                    is_byline
                    and len(text) < self.chars[node]
                    and node.tag not in _NON_POST_TAGS
                ):
                    if (
                        self.link_density[node] < _MENU_LINK_DENSITY
                        and node not in self.titles
                    ):
                        posts[node] = block
                visited.add(node)
                node = node.parent
        return posts

    def _summed_up(self, counts: Counter) -> Counter:
        for element in reversed(self.elements[1:]):
            if element in counts:
                counts[element.parent] += counts[element]
        return counts


def _element_signature(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _has_attribution(byline: Block) -> bool:
    return any(
        element.is_link or element.tag in ("cite", "time")
        for element, _ in byline.pieces
    )


def _name_words(element: Element) -> list[str]:
    if not element.attributes or element.tag in ("html", "body"):
        return []
    # Ignore a heading's id, which is usually generated from its text.
    keys = ("class", "role", "itemprop") + (
        () if element.tag in HEADING_TAGS else ("id",)
    )
    names = filter(None, map(element.attributes.get, keys))
    return [
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", " ".join(names))
        )
    ]


def _propagate_score(owner: Element, text: str, scores: Counter) -> None:
    block_score = min(len(text) / 100, 3)
    if len(text) >= _SHORT_BLOCK_CHARS:
        block_score += 1 + sum(map(text.count, _COMMAS))
    ancestor = owner.parent.block if owner.tag in PARAGRAPH_TAGS else owner
    for weight in _ANCESTOR_WEIGHTS:
        scores[ancestor] += weight * block_score
        if ancestor.parent is None:
            return
        ancestor = ancestor.parent.block


def _bonus(element: Element) -> int:
    has_article_word = not _ARTICLE_WORDS.isdisjoint(_name_words(element))
    return _TAG_BONUSES.get(element.tag, 0) + _NAME_BONUS * has_article_word


def _expand_container(candidate: Element, char_counts: Counter) -> Element:
    """Return the enclosing `article`, or else expand `candidate` past wrappers and flow tags."""
    article = candidate
    while article is not None and article.tag != "article":
        article = article.parent
    while candidate.parent is not None and candidate.tag != "main":
        if (
            char_counts[candidate.parent] > char_counts[candidate]
            and candidate.tag not in _FLOW_TAGS
        ):
            break
        candidate = candidate.parent
    return article or candidate


def _is_article_continuation(
    sibling: Element, best: Element, has_high_score: bool
) -> bool:
    """Check whether a sibling of the best container belongs to the same article."""
    is_similar = (
        _element_signature(sibling) == _element_signature(best)
        and _element_signature(best) not in _GENERIC_SIGNATURES
    )
    if best.tag in _TAG_BONUSES:
        return is_similar and has_high_score
    return is_similar or has_high_score or sibling.tag in _FLOW_TAGS
