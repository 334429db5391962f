"""Site boilerplate against a plain Python count."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from saleslake.llm.boilerplate import drop_boilerplate_lines

SCHEMA = "doc_id long, text string, source string, n_chars long, lines string, site int"


def brute_force(rows: list[tuple], max_share: float, min_pages: int) -> list[str | None]:
    """Plain count for lines of up to three words, which are a page's own if fewer than three pages hold them."""
    pages = defaultdict(set)
    for _, text, source, *_ in rows:
        if text is not None:
            pages[source].add(text)
    bare = lambda line: line.strip(" \t\r")
    lines_of = lambda page: {bare(x) for x in page.split("\n")} - {""}
    counts, totals = {}, {}
    for site, texts in pages.items():
        held = Counter(x for p in texts for x in lines_of(p))
        own = lambda page: sum(len(x) for x in lines_of(page) if held[x] < 3) >= 0.05 * sum(map(len, lines_of(page)))
        single, others = [p for p in texts if own(p)], [p for p in texts if not own(p)]
        counts[site] = Counter(x for p in single for x in lines_of(p)) + Counter({x for p in others for x in lines_of(p)})
        totals[site] = len(single) + bool(others)
    bad = lambda s, x: counts[s][bare(x)] >= min_pages and counts[s][bare(x)] > max_share * totals[s]
    return [None if t is None else "\n".join(x for x in t.split("\n") if not bad(s, x)) for _, t, s, *_ in rows]


def test_lines_equal_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        lines = [f"own line {rng.randrange(10**6)}" for _ in range(rng.randrange(4))]
        lines += [f"{' ' * rng.randrange(2)}menu {rng.randrange(1, 40) // rng.randrange(1, 9)}" for _ in range(4)] + [""]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), rng.choice(["a", "b", "b", "b", None]), 0, "x", 1))
    rows += [(900, None, "a", 0, None, None), (901, "", "a", 0, None, None), (902, "x\n" * 30_000, "c", 0, None, None)]
    rows += [(903 + i, "many copies\nof one text", "d", 0, None, None) for i in range(50)] + [rows[0]]
    found = drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA), max_share=0.1, min_pages=3)
    assert found.columns == ["doc_id", "text", "source", "n_chars", "lines", "site"]
    expected = brute_force(rows, 0.1, 3)
    assert any(e != r[1] for e, r in zip(expected, rows))
    got = sorted((r.doc_id, r.text or "", r.text is None, r.n_chars) for r in found.collect())
    assert got == sorted((r[0], e or "", e is None, None if e is None else len(e)) for r, e in zip(rows, expected))


def test_near_copies_are_one_page(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    article = [words(40) for _ in range(5)]
    menu = " ".join(words(60))
    texts = []
    for _ in range(40):
        copy = [list(line) for line in article]
        copy[rng.randrange(5)][rng.randrange(40)] = "changed"
        texts.append("\n".join(" ".join(line) for line in copy))
    pages = [" ".join(words(80)) for _ in range(60)]
    rows = [(i, t, "a", 0, "x", 1) for i, t in enumerate(texts + [f"{menu}\n{p}" for p in pages])]
    found = {r.doc_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i] for i in range(100)] == texts + pages


def test_long_menus_go_and_their_pages_stay(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    menus = {"long": words(200), "lines": "\n".join(words(3) for _ in range(25))}
    own = {(site, i): words(20) for site in menus for i in range(60)}
    rows = [(i if site == "long" else 100 + i, f"{menus[site]}\n{text}", site, 0, "x", 1) for (site, i), text in own.items()]
    found = sorted((r.doc_id, r.text) for r in drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == sorted((i if site == "long" else 100 + i, text) for (site, i), text in own.items())


def test_empty_table(spark):
    assert drop_boilerplate_lines(spark.createDataFrame([], SCHEMA)).collect() == []
