"""The main text of web pages: the best-scoring contiguous region of each page.

A page is cut into blocks of text. Every word of a block scores positive and every tag negative,
links most, and the class, id and role names around the block change what each word scores. One
linear scan finds the run of blocks with the largest total. Blocks whose names outweigh their
words, such as menus, neither help nor break a run and are left out of its text. Names of
elements around the whole article say nothing about it and are ignored.

The weights come from pages that label themselves: the text inside an ``article`` or ``main``
element is content, the rest is not. A bounded sample of such pages adjusts starting weights of
well-known names; every page is then scored the same way, with or without such an element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import record_batch, table

# Pages that adjust the weights, about and at most, chosen by a hash.
TRAINING_PAGES = 2_000
TAG_COST = 0.25
LINK_COST = 1.5
WORD_GAIN = 1.0
# Largest weight of a name, for each word under it.
NAME_LIMIT = 4.0

# Elements whose text is never shown as reading matter.
HIDDEN = frozenset("script style template noscript svg math iframe object canvas head select button textarea option datalist".split())
# Hidden elements that may close themselves, as in <svg/>.
CLOSABLE = frozenset(("svg", "math"))
# Elements that end the running block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Names of elements, classes, ids and roles around text that isn't the article.
SURROUNDINGS = frozenset("""ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies dialog discussion disqus footer form login menu menubar nav navbar navigation newsletter notice pagination
popup promo promoted related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Those that also name parts of articles. Until pages teach otherwise, they only lower a score.
AMBIGUOUS = frozenset(("discussion", "notice", "related"))
CONTENT = frozenset(("article", "main"))
# Elements that stand beside an article, whatever they hold.
BESIDE = frozenset(("aside", "footer", "menu", "nav"))
# A header holds a page's banner, but inside an article its heading.
BANNER = "header"

# Headings belong to what follows them, whatever stands between.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Inline elements that hold text of their own, such as adverts between sentences.
INLINE = frozenset(("ins", "span"))

# A tag's name and attributes; quotes may hold a closing bracket, unless one is never closed.
_TOKEN, _PLAIN_TOKEN = (re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][\w:-]*+)(" + attributes + r")>|[^<]+|<", re.S)
                        for attributes in (r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""", "[^>]*+"))
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def element_names(tag: str, attributes: str) -> frozenset[str]:
    """The words of the element's class, id and role, and its own name if that tells surroundings."""
    own = (tag,) if tag in SURROUNDINGS or tag == BANNER else ()
    if "=" not in attributes:
        return frozenset(own)
    named = " ".join("".join(m) for m in _NAMES.findall(attributes))
    return frozenset((*own, *(part.lower() for part in _NAME_PARTS.findall(named))))


def telling_names(elements: list[tuple[int, str, frozenset[str]]], words: list[int]) -> list[tuple[frozenset[str], bool]]:
    """For each element the names around its text, and whether a content element holds it.

    ``elements`` has the parent, tag and names of each, ``words`` the words directly in it. Names
    are ignored on the largest article and all around it; without an article, on elements that
    hold most of the page's words.
    """
    words, beside, story = list(words), [False] * len(elements), None
    for n in range(len(elements) - 1, 0, -1):
        words[elements[n][0]] += words[n]
    for n, (parent, tag, _) in enumerate(elements[1:], 1):
        beside[n] = beside[parent] or tag in BESIDE
        if tag in CONTENT and words[n] and not beside[n] and (
                story is None or (tag == "article", words[n]) > (elements[story][1] == "article", words[story])):
            story = n
    ignored = {n for n, held in enumerate(words) if 2 * held > words[0]} if story is None else set()
    while story:
        ignored.add(story)
        story = elements[story][0]
    told = [(frozenset(), False)]
    for n, (parent, tag, names) in enumerate(elements[1:], 1):
        around, inside = told[parent]
        inside = inside or tag in CONTENT
        if n in ignored:
            names = BESIDE & {tag}
        told.append((around | (names - {BANNER} if inside else names), inside))
    return told


def page_blocks(source: str) -> list[tuple[str, float, frozenset[str], bool]]:
    """Text, cost of the tags since the block before, telling names around it and whether a content
    element holds it, of each block with text, in page order."""
    blocks: list[tuple[str, float, int]] = []
    open_elements: list[tuple[str, int]] = []
    elements: list[tuple[int, str, frozenset[str]]] = [(0, "", frozenset())]
    held = [0]
    around = 0
    text: list[str] = []
    cost, at, heading, skipped = 0.0, 0, False, 0
    tokens, last_end = _TOKEN, source.rfind(">")

    def close() -> None:
        nonlocal cost, heading, skipped
        skipped = 0
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append((words, 0.0 if heading else cost, around))
            held[around] += words.count(" ") + 1
            cost, heading = 0.0, elements[around][1] in HEADINGS
        text.clear()

    while at < len(source):
        if at > last_end:  # no tag ends any more
            text.append(source[at:] if not skipped and not source.startswith(("<!", "<?"), at) else "")
            break
        token = tokens.match(source, at)
        if token[0] == "<" and tokens is _TOKEN and _PLAIN_TOKEN.match(source, at)[2]:
            tokens = _PLAIN_TOKEN  # a quote is never closed
            continue
        at = token.end()
        tag = token[2]
        if tag is None:
            if not skipped and not token[0].startswith(("<!", "<?")):
                text.append(token[0])
            continue
        tag = tag.lower()
        if tag not in HIDDEN:
            cost += LINK_COST if tag == "a" and not token[1] else TAG_COST
        if tag in CLOSABLE and token[3].endswith("/"):
            continue
        if tag in HIDDEN and not token[1]:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            # An unclosed head ends where the body begins; other unclosed ones take the rest.
            if end is None and tag == "head":
                end = re.compile(r"(?=<body)", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in INLINE:
            if skipped:
                skipped += -1 if token[1] else 1
            elif not token[1] and element_names(tag, token[3]) & (SURROUNDINGS - AMBIGUOUS):
                skipped = 1
        if tag in BLOCKS:
            close()
            if open_elements and open_elements[-1][0] == "p":  # any block ends a paragraph
                around = open_elements.pop()[1]
            if token[1]:
                for depth in range(len(open_elements) - 1, -1, -1):
                    if open_elements[depth][0] == tag:
                        around = open_elements[depth][1]
                        del open_elements[depth:]
                        break
            elif tag not in VOID and (tag != "p" or "=" in token[3]):
                open_elements.append((tag, around))
                elements.append((around, tag, element_names(tag, token[3])))
                held.append(0)
                around = len(elements) - 1
        elif tag in ("br", "td", "th"):
            text.append(" ")
    close()
    told = telling_names(elements, held)
    return [(words, cost, *told[at]) for words, cost, at in blocks]


def count_names(pages: Iterator[str]) -> tuple[Counter, Counter]:
    """Words under each name that are content and that aren't, on pages with a content element.

    Text under a well-known name of surroundings is no content even inside the element, unless the
    name is ambiguous.
    """
    known = {*SURROUNDINGS, BANNER} - AMBIGUOUS
    inside, outside = Counter(), Counter()
    for source in pages:
        blocks = page_blocks(source)
        if any(marked for *_, marked in blocks):
            for words, _, names, marked in blocks:
                held = inside if marked and not names & known else outside
                for name in names:
                    held[name] += words.count(" ") + 1
    return inside, outside


def name_weights(inside: Counter, outside: Counter) -> dict[str, float]:
    """Log-odds that a word under a name is content.

    Well-known names start as if they had been seen, so few pages move them little.
    """
    outside = outside + Counter(dict.fromkeys({*SURROUNDINGS, BANNER} - AMBIGUOUS, 500) | dict.fromkeys(AMBIGUOUS, 30))
    return {n: max(-NAME_LIMIT, min(NAME_LIMIT, math.log((inside[n] + 20) / (outside[n] + 20)))) for n in {*inside, *outside}}


def word_score(names: frozenset[str], weights: dict[str, float]) -> float:
    """What each word under these names scores: the worst name counts, or the best if none is bad."""
    found = [weights.get(name, 0.0) for name in names]
    worst = min(found, default=0.0)
    return WORD_GAIN + (worst if worst < 0 else max(found, default=0.0))


def main_text(source: str, weights: dict[str, float]) -> str:
    """The blocks of the best region, two line feeds between them.

    A page without a region that scores above zero has no text.
    """
    blocks = [(words, cost, word_score(names, weights)) for words, cost, names, _ in page_blocks(source)]
    best = total = 0.0
    first = last = start = 0
    for n, (words, cost, gain) in enumerate(blocks):
        if gain <= 0:
            continue
        # A region pays for the tags between its blocks, not for those before it.
        if total <= cost:
            total, start = 0.0, n
        else:
            total -= cost
        total += (words.count(" ") + 1) * gain
        if total >= best:
            best, first, last = total, start, n + 1
    return "\n\n".join(words for words, _, gain in blocks[first:last] if gain > 0)


def extract_pages(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``pages`` without the source, with ``text`` and its length ``n_chars``.

    A null source is empty and gives an empty text. Columns named ``text`` or ``n_chars`` are
    replaced; all others stay.
    """
    # Hashes spread evenly, so a bound on them leaves about as many pages as wanted.
    place = F.pmod(F.xxhash64(id_column, F.xxhash64(html_column)), F.lit(max(1, pages.count())))
    sample = pages.filter(F.col(html_column).isNotNull() & (place < TRAINING_PAGES)).select(html_column)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = count_names(source for batch in batches for source in batch.column(0).to_pylist())
        names = list({*inside, *outside})
        yield record_batch(name=pa.array(names, pa.string()), inside=pa.array([inside[n] for n in names], pa.int64()),
                           outside=pa.array([outside[n] for n in names], pa.int64()))

    seen = (sample.mapInArrow(count, "name string, inside long, outside long").groupBy("name")
            .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    weights = name_weights(Counter({r.name: r.inside for r in seen}), Counter({r.name: r.outside for r in seen}))
    kept = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py() or "", weights) for source in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=[*kept, "text", "n_chars"])

    rows = pages.select(*kept, html_column)
    return rows.mapInArrow(extract, rows.drop(html_column).schema.add("text", "string").add("n_chars", "long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_pages(table(spark, base_dir, "pages")).select("page_id", "url", "text", "n_chars")
