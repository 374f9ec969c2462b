"""Document operators against brute-force versions on small, odd rows, and on an empty table."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendscope.llm import jaccard_join, language_model, license_scan, packing, perplexity, quality_model, toxicity
from tests.llm.rows import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_rule_counts_and_verdict(docs):
    model = perplexity.fit(perplexity.count_runs(docs))
    measured = perplexity.measure(docs, model)
    got = perplexity.judge(measured, perplexity.language_bands(measured)).collect()
    assert len(got) == docs.count()
    for r in got:
        words = WORD.findall(r.text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in r.text or ""), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r.kept and r.base_failed)


def test_trigram_probabilities_sum_to_one(docs):
    model = perplexity.fit(perplexity.count_runs(docs))
    contexts = model[0].codes >> 8
    never_seen = [int.from_bytes(t, "big") for t in (b"q#zq", b"\x00\x01\x02\x03", b"##th")]
    for context in [*np.unique(contexts)[::40][:50], *never_seen]:
        total = 2.0 ** perplexity.log_probabilities((int(context) << 8) + np.arange(256), model)
        assert abs(total.sum() - 1) < 1e-4


def test_filters_return_rows_unchanged(docs):
    kept = perplexity.filter_documents(docs)
    assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty()
    assert 0 < kept.count() < docs.count()


def test_near_copies(spark, docs):
    base = docs.where("doc_id < 20").select("doc_id", "text")
    near = base.select((F.col("doc_id") + 100).alias("doc_id"), F.concat("text", F.lit(" and one more end")).alias("text"))
    half = base.select((F.col("doc_id") + 200).alias("doc_id"), F.expr("substring(text, 1, int(length(text) * 0.8))").alias("text"))
    rows = docs.select("doc_id", "text").unionByName(near).unionByName(half).cache()
    sets = {}
    for r in rows.collect():
        w = WORD.findall(lower(r.text))
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    got = jaccard_join.similar_groups(rows).collect()
    assert len(got) == rows.count()
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]) for r in got)


def test_packing_is_gapless_and_keeps_every_token(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = packing.pack(packing.token_pieces(docs, path, capacity=256), capacity=256).toPandas()
    out = out.sort_values(["sequence_id", "offset"])
    assert (out.offset == out.groupby("sequence_id").length.cumsum() - out.length).all()
    sizes = out.groupby("sequence_id").length.sum()
    room = []  # plain best fit, longest first
    for n in sorted(out.length, reverse=True):
        fits = [i for i, left in enumerate(room) if left >= n]
        at = min(fits, key=room.__getitem__) if fits else room.append(256) or len(room) - 1
        room[at] -= n
    assert sizes.max() <= 256 and len(sizes) <= len(room)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter(tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in docs.collect())
    whole = out.sort_values("piece").drop_duplicates(["doc_id", "piece"]).groupby("doc_id").ids.agg(b"".join)
    assert {tuple(np.frombuffer(x, "<u4").tolist()) for x in whole} == set(expected)


def test_packing_keeps_separator_characters(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up for the test: control characters and white space of all kinds.
    texts = ["a\x1cb", "a\x1d b\x1e\x1f", "\x1f", " \x1c\u2003x\x85y\u00a0\x1dz\n"]
    got = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == expected


def test_language_model(docs):
    train = docs.where("doc_id % 3 > 0 or doc_id > 100")
    model, rare = language_model.fit(train.select("text"))
    counts = Counter(w for r in train.collect() for w in [*WORD.findall(lower(r.text)), None])
    each = sum(counts.values()) + len(counts) + 1
    got = language_model.score(docs, model, rare).collect()
    assert len(got) == docs.count() and model.tokens == sum(counts.values())
    for r in got:
        tokens = [*WORD.findall(lower(r.text)), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / each) for t in tokens), rel_tol=1e-9)
        assert r.score < 0


def test_language_model_keeps_its_bits_in_parts(docs, monkeypatch):
    def scores():
        model, rare = language_model.fit(docs.where("doc_id % 3 > 0").select("text"))
        return np.array([r.score / r.n_tokens for r in language_model.score(docs.where("doc_id < 1000"), model, rare).orderBy("doc_id", "text").collect()])

    whole = scores()
    monkeypatch.setattr(language_model, "LEAST_BITS", 1 << 10)
    monkeypatch.setattr(language_model, "MOST_BITS", 1 << 12)
    assert np.abs(scores() - whole).mean() < 0.05


def test_licences(spark):
    notice = license_scan.NOTICES["isc"]
    rows = [
        (1, "Under the MIT License, or cc-by; the mit license again"),
        (2, "see: " + notice.replace("for any purpose", "for any good purpose") + " end"),
        (3, None),
        (4, "gnu general license, apache 2 license"),
        (4, "GNU General Public License"),
    ]
    found = license_scan.find_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = sorted((r.doc_id, r.n_words, [(s.start, s.label, s.exact) for s in r.spans]) for r in found)
    assert spans[0] == (1, 11, [(2, "mit", True), (5, "cc-by", True), (8, "mit", True)])
    assert [(s[1], s[2]) for s in spans[1][2]] == [("isc", False)]
    assert spans[2:] == [(3, 0, []), (4, 4, [(0, "gpl", True)]), (4, 6, [])]


def test_a_repeated_pair_is_no_notice(spark):
    texts = ["this software " * 40, license_scan.NOTICES["isc"]]
    rows = license_scan.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(s.label, s.coverage) for s in r.spans if not s.exact] for r in rows] == [[], [("isc", 1.0)]]
    assert license_scan.template_pairs(spark).agg(F.max("pairs")).first()[0] <= 64 * license_scan.PAIR_SETS


def test_neutral_mentions_are_not_toxic(spark):
    # Made up for the test: a group is named in most toxic texts, but an insult makes them toxic.
    rows = [(i, f"{'idiot' if i % 4 == 0 else ''} {'muslim' if i % 4 == 0 or i % 12 == 1 else ''} text {i % 7} goes on") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, "doc_id", "text", "toxic"))
    tests = spark.createDataFrame([("a muslim friend",), ("such an idiot",), ("",), (None,)], "text string")
    scores = [r.score for r in toxicity.score(tests, model).collect()]
    assert scores[0] < 0.5 < scores[1] and scores[2] == scores[3] < 0.5


def test_quality_classes(docs):
    measured = quality_model.statistics(docs).withColumn("y", (~F.coalesce(F.col("text").contains("$"), F.lit(False))).cast("int"))
    scored = quality_model.score(measured, quality_model.fit(measured), keep=["doc_id", "y"]).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert all(r.score > 0.5 for r in scored if r.doc_id < 60)


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    model = perplexity.fit(perplexity.count_runs(none))
    assert perplexity.measure(none, model).isEmpty()
    assert jaccard_join.similar_groups(none).isEmpty()
    assert license_scan.find_spans(none).isEmpty()
    assert packing.pack(packing.token_pieces(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))).isEmpty()
    model, rare = language_model.fit(none.select("text"))
    assert language_model.score(none, model, rare).isEmpty()
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    assert toxicity.score(none, toxicity.fit(toxicity.labelled_sample(none, labels, "doc_id", "text", "toxic"))).isEmpty()
    assert quality_model.fit(quality_model.statistics(none).withColumn("y", F.lit(1))) is not None


def test_trigram_probabilities_equal_their_definition(spark):
    usual = documents(spark).where("doc_id < 60").select("text")
    texts = [r.text.encode() for r in usual.collect()]
    texts = [t for t in texts if not any(c in b"#*$%&|<>" for c in t)]
    model = perplexity.fit(perplexity.count_runs(usual))
    grams = {5: Counter(t[i : i + 5] for t in texts for i in range(len(t) - 4))}
    for size in (4, 3, 2, 1):
        grams[size] = Counter(g[1:] for g in grams[size + 1])  # how many bytes each one follows

    def discount(counts):
        n1, n2, n3, n4 = (sum(n == k for n in counts.values()) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        cuts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        return lambda n: min(max(cuts[min(n, 3) - 1], 0.1), min(n, 3))

    cuts = {size: discount(grams[size]) for size in (2, 3, 4, 5)}

    def chance(gram):
        if len(gram) == 1:
            return (grams[1][gram] + 1) / (sum(grams[1].values()) + 256)
        counts, cut = grams[len(gram)], cuts[len(gram)]
        same = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        if not same:
            return chance(gram[1:])
        own = counts[gram] - cut(counts[gram]) if gram in counts else 0
        return (own + sum(map(cut, same)) * chance(gram[1:])) / sum(same)

    seen = [g for g, _ in grams[5].most_common(40)] + sorted(grams[5])[::200]
    for gram in seen + [g[:k] + b"#" + g[k + 1 :] for k, g in enumerate(seen[:5])]:
        got = perplexity.log_probabilities(np.array([int.from_bytes(gram, "big")]), model)[0]
        assert math.isclose(2.0**got, chance(gram), rel_tol=1e-4)


def test_perplexity_sees_more_than_three_bytes(spark):
    """A text may be made of usual trigrams only and still be unusual."""
    usual = ["abcde " * 60, "xbcdy " * 60]
    model = perplexity.fit(perplexity.count_runs(spark.createDataFrame([(" ".join(f"{a}{i}" for i, a in enumerate(t.split())),) for t in usual], "text string")))
    right, wrong = (perplexity.log_probabilities(np.array([int.from_bytes(t, "big")]), model)[0] for t in (b"abcde", b"abcdy"))
    assert right > wrong + 3


def test_symbols_between_words_are_unusual(spark):
    # Made up for the test: menus and symbols in texts that pass the counting rules.
    rows = [(r.doc_id, r.text, "en") for r in documents(spark).where("doc_id < 60").collect()]
    rows += [(100 + i, t.replace(" ", " | "), "en") for i, t, _ in rows[:6]] + [(200 + i, t.replace(" ", "&&& "), "en") for i, t, _ in rows[:6]]
    kept = perplexity.filter_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in kept.collect()} == set(range(60))


def test_prefixes_never_rule_out_a_link():
    rng, ruled_out = np.random.default_rng(4), 0
    for _ in range(2000):
        n, changed = int(rng.integers(1, 300)), rng.random() * 0.6
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
        b = np.unique(np.where(rng.random(len(a)) < changed, rng.integers(0, 1 << 63, len(a)).astype(np.uint64), a))
        may = jaccard_join._may_link(len(a), jaccard_join._beginnings(a), len(b), jaccard_join._beginnings(b))
        assert may or not jaccard_join._linked(a, b)
        ruled_out += not may
    assert ruled_out > 500
