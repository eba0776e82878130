"""The main text of web pages, with a wrapper induced from the pages of each host.

Pages of a host are grouped by layout, which is the frame of sections that they have. The element
tree of every page is aligned with the commonest tree of its layout by simple tree matching: the
largest set of node pairs with equal tags that keeps both order and nesting. Aligned nodes whose
text is the same on most pages of the layout are template; nodes whose text varies are slots that
hold content. What stands in an article is content even if other articles say the same. Slots in menus, footers, forms, adverts, comments and the like are told by their tags
and class names and left out.

Layouts with too few pages to learn from are learned together, as one mixed layout of their host.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.tasks import map_batches

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile("[\\s\xa0]+")
# Elements that begin and end a block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements whose text is no part of the page's text, read up to their end tag.
RAW = frozenset("script style noscript template textarea title iframe svg select button object".split())
# Elements and class names that hold no main text.
ASIDE = frozenset("nav footer aside form menu dialog".split())
ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|footer|menu|nav|navbar|navigation|"
                         r"newsletter|notice|popup|promo\w*|related|reply|replies|sidebar|sponsor\w*|subscribe|toolbar)(?:$|[\s_-])", re.I)
# These hold none either, unless there is an article inside: some pages name the frame of their article so.
WRAPPER_NAMES = re.compile(r"(?:^|[\s_-])(?:share|sharing|social|widget)(?:$|[\s_-])", re.I)
MAIN = {"main": 1, "article": 2}
# What a new element closes if it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = frozenset("ul ol menu dl table article section div body".split())
# Elements that make up a page's layout; the others hold running text.
FRAME = frozenset("article body dialog div footer form header html main menu nav section".split())
DIGITS = re.compile("[0-9]+")
MIXED = 0
# A node is template if its text is the same on more than this share of at least so many different pages.
CONSTANT_SHARE, CONSTANT_PAGES = 0.6, 2


class Node:
    __slots__ = ("key", "children", "parent", "aside", "main", "outside", "place", "shape", "tag", "wrapped")

    def __init__(self, tag: str, names: str, parent: Node | None):
        self.tag, self.key, self.parent, self.children = tag, f"{tag} {names}" if names else tag, parent, []
        self.main = max(MAIN.get(tag, 0), parent.main if parent is not None else 0)
        other = tag in ASIDE or (tag == "header" and not self.main)
        self.outside = (parent is not None and parent.outside) or other or bool(names and ASIDE_NAMES.search(names))
        # An article begins anew in a wrapper whose name says little, but not in what is an aside for other reasons.
        wrapped = parent is not None and parent.wrapped and tag != "article"
        self.wrapped = wrapped or bool(names and WRAPPER_NAMES.search(names))
        self.aside = self.outside or self.wrapped
        self.place = self.shape = None
        if parent is not None:
            parent.children.append(self)


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of block elements, and the page's blocks of text with the element each lies in."""
    root = node = Node("", "", None)
    blocks: list[tuple[Node, str]] = []
    run: list[str] = []
    at, end, last = 0, len(page), page.rfind(">") + 1  # no tag ends after ``last``, however many begin

    def close() -> None:
        if run:
            text = SPACE.sub(" ", html.unescape("".join(run))).strip(" ")
            if text:
                blocks.append((node, text))
            run.clear()

    while at < end:
        token = TOKEN.search(page, at, last) if at < last else None
        if token is None:
            rest = page[at:]
            cut = re.search(r"<[a-zA-Z/!][^>]*\Z", rest)  # a tag that the page's end cuts off
            run.append(rest[: cut.start()] if cut else rest)
            break
        if token.start() > at:
            run.append(page[at : token.start()])
        at = token.end()
        tag = token[2]
        if tag is None:
            if token[0].startswith("<!--") and not token[0].endswith("-->"):
                break  # a comment that is never closed
            continue
        tag = tag.lower()
        if tag in RAW:
            if not token[1] and not token[3].endswith("/"):
                over = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
                at = over.end() if over else end
        elif tag not in BLOCKS:
            if tag in ("br", "img", "input", "wbr"):
                run.append(" " if tag == "br" else "")
        elif token[1]:
            close()
            up = node
            while up is not None and up.tag != tag:
                up = up.parent
            if up is not None and up.parent is not None:
                node = up.parent
        else:
            close()
            up = node
            while up.tag == "p" or up.tag in CLOSES.get(tag, ()):
                up = up.parent
            if tag in CLOSES:
                seek = up
                while seek.parent is not None and seek.tag not in HOLDERS:
                    if seek.tag in CLOSES[tag]:
                        up = seek.parent
                    seek = seek.parent
            node = Node(tag, " ".join(x for m in NAMES.findall(token[3]) for x in m if x) if token[3] else "", up)
            if tag == "hr":
                node = up
    close()
    return root, blocks


def shape(node: Node) -> int:
    """A number that is equal for trees of equal form; worked out without recursion."""
    stack = [(node, False)]
    while stack:
        own, ready = stack.pop()
        if ready:
            own.shape = hash((own.key, *[c.shape for c in own.children]))
        else:
            stack.append((own, True))
            stack.extend((c, False) for c in own.children)
    return node.shape


def match(a: Node, b: Node, depth: int = 0) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching of two trees whose roots have equal keys: size and pairs.

    Children of equal form at either end are matched at once, which never makes the result
    smaller; the table is needed only for what differs between them.
    """
    pairs, size = [(a, b)], 1
    xs, ys = a.children, b.children
    low, high = 0, 0
    while low < min(len(xs), len(ys)) and xs[low].shape == ys[low].shape:
        low += 1
    while high < min(len(xs), len(ys)) - low and xs[-1 - high].shape == ys[-1 - high].shape:
        high += 1
    for x, y in [*zip(xs[:low], ys[:low]), *(zip(xs[-high:], ys[-high:]) if high else ())]:
        stack = [(x, y)]
        while stack:
            x, y = stack.pop()
            pairs.append((x, y))
            size += 1
            stack.extend(zip(x.children, y.children))
    xs, ys = xs[low : len(xs) - high], ys[low : len(ys) - high]
    if not xs or not ys or depth > 200:
        return size, pairs
    found = {}
    table = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    for i, x in enumerate(xs):
        for j, y in enumerate(ys):
            best = max(table[i][j + 1], table[i + 1][j])
            if x.key == y.key:
                found[i, j] = match(x, y, depth + 1)
                best = max(best, table[i][j] + found[i, j][0])
            table[i + 1][j + 1] = best
    i, j = len(xs), len(ys)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.extend(found[i, j][1])
    return size + table[len(xs)][len(ys)], pairs


def _fingerprint(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _layout(root: Node) -> int:
    """A number for which sections lie in which, however often; digits in names and asides do not count."""
    paths, stack = set(), [(root, 0)]
    while stack:
        node, path = stack.pop()
        paths.add(path)
        stack.extend((c, _fingerprint(f"{path} {DIGITS.sub('', c.key)}")) for c in node.children if c.tag in FRAME and not c.aside)
    return _fingerprint(str(sorted(paths)))


def _skeleton(node: Node) -> str:
    """The tree as JSON: the key of each node in page order, with the place of its parent. Sets each node's ``place``."""
    out, stack = [], [(node, -1)]
    while stack:
        own, parent = stack.pop()
        own.place = len(out)
        out.append((own.key, parent))
        stack.extend((c, own.place) for c in reversed(own.children))
    return json.dumps(out)


def _tree(skeleton: str) -> Node:
    nodes: list[Node] = []
    for place, (key, parent) in enumerate(json.loads(skeleton)):
        node = Node("", "", nodes[parent] if parent >= 0 else None)
        node.key, node.place = key, place
        nodes.append(node)
    shape(nodes[0])
    return nodes[0]


class _References(dict):
    """Reference trees by their skeleton, a few at a time."""

    def __missing__(self, skeleton: str) -> Node:
        if len(self) > 1000:
            self.clear()
        tree = self[skeleton] = _tree(skeleton)
        return tree


def _slots(skeleton: str, owners: list[int], marks: list[int], reference: Node) -> list[int | None]:
    """For each text, given by its node's place and its fingerprint, a number for that text at the
    matching place of the reference; None if no place matches."""
    places = {own.place: other.place for own, other in match(_tree(skeleton), reference)[1]}
    return [(mark + places[k] * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63) if k in places else None for k, mark in zip(owners, marks)]


def main_text(texts: list[str], main: list[int]) -> str:
    """The texts joined by line breaks; if any are in an article or main element, only these."""
    return "\n".join([text for text, inner in zip(texts, main) if inner] or texts)


READ = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("host", pa.string()), ("layout", pa.int64()), ("content", pa.int64()), ("skeleton", pa.string()),
                  ("owners", pa.list_(pa.int32())), ("marks", pa.list_(pa.int64())), ("main", pa.list_(pa.int32())), ("texts", pa.list_(pa.string()))])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's layout, tree and texts outside asides; ``content`` is null if there are none."""
    for batch in batches:
        rows = []
        for page_id, url, page, host in zip(*(c.to_pylist() for c in batch.columns)):
            root, blocks = parse(page or "")
            blocks = [(node, text) for node, text in blocks if not node.aside]
            texts, main = [text for _, text in blocks], [node.main for node, _ in blocks]
            skeleton = _skeleton(root)
            rows.append((page_id, url, host, _layout(root), _fingerprint(main_text(texts, main)) if texts else None, skeleton,
                         [node.place for node, _ in blocks], [_fingerprint(text) for text in texts], main, texts))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(READ)], schema=READ)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trees = _References()
    for batch in batches:
        counts: Counter = Counter()
        for host, layout, skeleton, owners, marks, reference in zip(*(c.to_pylist() for c in batch.columns)):
            counts.update((host, layout, slot) for slot in set(_slots(skeleton, owners, marks, trees[reference])) if slot is not None)
        columns = [*([key[k] for key in counts] for k in range(3)), list(counts.values())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()))], ["host", "layout", "slot", "n"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trees = _References()
    for batch in batches:
        found = []
        for skeleton, owners, marks, main, texts, reference, template in zip(*(c.to_pylist() for c in batch.columns[2:])):
            if template and texts:
                constant = set(template)
                kept = [k for k, slot in enumerate(_slots(skeleton, owners, marks, trees[reference])) if main[k] == MAIN["article"] or slot not in constant]
                texts, main = [texts[k] for k in kept], [main[k] for k in kept]
            found.append(main_text(texts, main))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array([len(x) for x in found], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each page; null or empty pages have an empty text.

    Pages without a host in their address are taken as one host. Pages with the same main text count
    once when the template is learned.
    A host with a single page shows no template; there only tags and class names tell what is left out.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"),
                        F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)).alias("host"))
    read = map_batches(rows, _read, "page_id long, url string, host string, layout long, content long, skeleton string, "
                                    "owners array<int>, marks array<long>, main array<int>, texts array<string>")
    seen = read.filter("content is not null").select("host", "layout", "content", "skeleton", "owners", "marks")
    seen = stored(seen.dropDuplicates(["host", "layout", "content"]), "pages")

    # The tables of layouts are written so that their sizes are known: while they are small, Spark sends
    # them to the pages instead of shuffling the pages.
    layouts = stored(seen.groupBy("host", "layout").agg(F.count(F.lit(1)).alias("alike")), "layouts")
    grouped = seen.join(layouts, ["host", "layout"]).withColumn("layout", F.when(F.col("alike") >= CONSTANT_PAGES, F.col("layout")).otherwise(MIXED))
    shapes = grouped.groupBy("host", "layout", "skeleton").agg(F.count(F.lit(1)).alias("n"))
    references = stored(shapes.groupBy("host", "layout").agg(F.sum("n").alias("pages"), F.max(F.struct("n", "skeleton"))["skeleton"].alias("reference"))
                        .filter(F.col("pages") >= CONSTANT_PAGES), "references")

    slots = map_batches(grouped.join(references, ["host", "layout"]).select("host", "layout", "skeleton", "owners", "marks", "reference"), _count_slots,
                        "host string, layout long, slot long, n long")
    template = (slots.groupBy("host", "layout", "slot").agg(F.sum("n").alias("n")).join(references.select("host", "layout", "pages"), ["host", "layout"])
                .filter(F.col("n") > CONSTANT_SHARE * F.col("pages")).groupBy("host", "layout").agg(F.collect_set("slot").alias("template")))
    wrappers = stored(references.join(template, ["host", "layout"], "left").select("host", "layout", "pages", F.struct("reference", "template").alias("wrapper")), "wrappers")
    # For pages whose layout has no wrapper of its own: that of the mixed layout, or else of the commonest one.
    others = wrappers.groupBy("host").agg(F.max(F.struct(F.col("layout") == MIXED, "pages", "layout", "wrapper"))["wrapper"].alias("other"))

    final = read.join(wrappers.select("host", "layout", "wrapper"), ["host", "layout"], "left").join(others, "host", "left").withColumn("wrapper", F.coalesce("wrapper", "other"))
    return map_batches(final.select("page_id", "url", "skeleton", "owners", "marks", "main", "texts", "wrapper.reference", "wrapper.template"), _extract,
                       "page_id long, url string, text string, n_chars long")
