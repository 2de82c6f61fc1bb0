"""Source divergence equals a plain count of all terms."""

import random
import re
from collections import Counter, defaultdict

from redeemkit.llm import source_divergence


def plain(rows, least=3, top=200):
    """The definition, term by term."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    kept = {lang: [t for t, n in held.items() if n >= least] for lang, held in docs.items()}
    share = lambda n, total, size: 1 + 10**9 * (n + 1) // (total + size)
    out = set()

    def shares(found, lang):
        total = sum(found[t] for t in kept[lang])
        return {t: share(found[t], total, len(kept[lang])) for t in kept[lang]}

    for (lang, source), found in counts.items():
        p = shares(found, lang)
        q = shares(sum((c for g, c in counts.items() if g[0] == lang), Counter()), lang)
        pairs = [(other, sum((p[t] - o[t]) ** 2 // o[t] for t in p)) for (l, other), c in counts.items()
                 if l == lang and other != source for o in [shares(c, lang)]]
        terms = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in p if found[t] and p[t] > q[t]]
        for part, ranked in (("pair", pairs), ("term", terms)):
            ranked.sort(key=lambda x: (-x[1], x[0].encode()))
            out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1) if part == "pair" or i <= top}
    return out


def audited(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(4)
    got = [tuple(r) for r in source_divergence.divergence(docs, **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_a_plain_count(spark):
    draw = random.Random(1)
    stems = ["".join(draw.choice("abé漢") for _ in range(draw.randint(1, 9))) for _ in range(40)]
    word = lambda: draw.choice(stems) + draw.choice(["", "", "x", "longending", "longendings"])
    rows = [(" ".join(word().upper() if draw.random() < 0.2 else word() for _ in range(draw.randint(0, 60))), draw.choice(["en", "fr", None]),
             draw.choice(["a", "b", "b", "b", "c", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("1 2 3", "de", "numbers"), ("once", "de", "words"), ("x" * 50_000, "en", "a"), rows[0], rows[0], ("a_b[c]{d}@e`f^g", "en", "a")]
    assert audited(spark, rows, top=15) == plain(rows, top=15)


def test_no_documents_and_no_terms(spark):
    assert audited(spark, []) == set()
    assert audited(spark, [("a", "en", "s"), ("b", "en", "t")]) == {("en", "s", "pair", "t", 0, 1), ("en", "t", "pair", "s", 0, 1)}


def test_a_prefix_counts_documents_not_terms(spark):
    """Three terms with one beginning in a single document do not keep it alive."""
    rows = [("commonbeginning commonbeginnings commonbeginningly", "en", "s"), ("other", "en", "s")] + [("shared", "en", "t")] * 3
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert source_divergence._surviving(docs, 0, None, 3).any() and [r["term"] for r in source_divergence.frequent_terms(docs).collect()] == ["shared"]
    assert not source_divergence._surviving(docs.limit(2), 0, None, 3).any()
