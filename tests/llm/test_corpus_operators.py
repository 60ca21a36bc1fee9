"""Corpus operators on small rows made up here, odd ones included, against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from starload.llm import decontamination, fingerprints, fixity, language, language_model, mixing, near_duplicates, pages, sharding, tokens

SCHEMA = "doc_id long, text string, lang string, source string, label string, words int"
TOKEN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return TOKEN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_rows():
    """Invented texts with copies, edits, NULLs, empty and very long ones and a repeated row."""
    rng = random.Random(5)
    syllables = {"aa": ["the", "ing", "ow", "th"], "bb": ["que", "ou", "eau", "ré"]}
    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    rows = []
    for i in range(120):
        lang = rng.choice(["aa", "bb"])
        rows.append([i, text(lang, rng.randint(1, 200)), lang, rng.choice(["x", "y", "z", None]), "own", 1])
    rows[3][1] = rows[4][1]
    edited = rows[5][1] = text("aa", 150)
    rows[6][1] = edited + " ending"
    rows[7][1], rows[8][1], rows[9][1], rows[10][1] = None, "", "?! --", text("bb", 40_000)
    rows[11][3], rows[12][2] = "x", None
    return [tuple(r) for r in rows] + [tuple(rows[20])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert mixing.mixed_words(none).count() == 0
    assert sharding.shard_assignments(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert decontamination.find_passages(none, items).count() == 0
    assert decontamination.find_passages(docs, items).where("contaminated").count() == 0
    assert language.identify(docs, language.train(none)).select("lang_pred").distinct().collect()[0][0] == "und"
    assert language_model.score_documents(none).count() == 0
    assert pages.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_mix_meets_targets_and_repeats_at_most_three_times(docs):
    rows = mixing.mixed_words(docs, block_words=4).collect()
    assert len(rows) == 121 and all(0 <= r.taken <= 3 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    for size, words in taken.items():
        assert abs(words - target[size]) <= 0.02 * target[size] + 40
        assert target[size] <= 3 * size + 1e-6
    assert sorted(mixing.mixed_words(docs, block_words=4).collect()) == sorted(rows)


def test_shards_are_equal_and_match_the_mixture(docs):
    rows = sharding.shard_assignments(docs).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for source in ("x", "y", "z", None):
        parts = [sum(r.shard == s and r.source == source for r in rows) for s in range(8)]
        assert max(parts) - min(parts) <= 2
    dealt = sharding.shard_documents(docs)
    assert dealt.count() == 121 and dealt.columns == docs.columns + ["shard", "slot"]


def test_near_duplicates_equal_brute_force(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    sets = {r[0]: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words_of(r[1])) else set() for r in made_up_rows()}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                assert got[a] == got[b]
    assert got[3] == got[4] == 3 and got[5] == got[6] == 5 and [got[k] for k in (7, 8, 9)] == [7, 8, 9]
    kept = near_duplicates.unique_documents(docs)
    assert kept.count() == len(set(got.values())) and kept.columns == docs.columns


def test_copies_are_found_among_many_texts_with_a_common_passage(spark, monkeypatch):
    """Made-up texts that all share a passage fill common buckets without being near-duplicates."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 16)
    rng = random.Random(8)
    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, rows = words(120), []
    for k in range(0, 240, 2):
        own = words(60)
        rows += [(k, " ".join(passage + own)), (k + 1, " ".join(passage + (own[:-5] + words(5) if k % 3 else words(60))))]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: k - 1 if k % 2 and (k - 1) % 3 else k for k in range(240)}


def test_copies_are_found_if_only_one_repeats_a_passage(spark):
    """Made-up pairs with similar shingle sets; one text of each repeats a part a hundred times."""
    rng, rows = random.Random(9), []
    for k in range(0, 400, 2):
        words = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        rows += [(k, " ".join(words)), (k + 1, " ".join(words[:30] * 100 + words))]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: k - k % 2 for k in range(400)}


def test_passages_equal_brute_force_in_any_number_of_groups(spark, docs):
    long, short = words_of(made_up_rows()[10][1]), words_of(made_up_rows()[20][1])
    items = spark.createDataFrame([(1, " ".join(long[100:130])), (2, " ".join(short[:2]).upper()), (3, None), (4, ""), (None, "the"),
                                   (5, "not there at all")], "item_id long, text string")
    windows = {tuple(long[100 + i:113 + i]) for i in range(18)} | {tuple(short[:2])}
    for group_bytes in (1 << 20, 60):
        for r in decontamination.find_passages(docs, items, group_bytes=group_bytes).collect():
            w, hit = words_of(r.text), set()
            for n in {len(x) for x in windows}:
                hit |= {k for i in range(len(w) - n + 1) if tuple(w[i:i + n]) in windows for k in range(i, i + n)}
            assert (r.n_words, r.n_hit) == (len(w), len(hit))
            assert r.contaminated == bool(hit and 20 * len(hit) >= len(w))


def test_language_model_of_languages_is_right_on_unseen_texts(spark, docs):
    model = language.train(docs.where("doc_id >= 40"))
    rows = language.identify(docs.where("doc_id < 40 and doc_id not in (7, 8, 9)"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows if r.lang) >= 0.9 * len(rows)
    odd = language.identify(docs.where("doc_id in (7, 8, 9)"), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    kept = language.identified_documents(docs, model)
    assert kept.columns == docs.columns and kept.where("lang is not null").count() >= 0.99 * docs.where("lang is not null and doc_id not in (7, 8, 9)").count()
    noise = ["x 1234 9999 #### 77", "これは日本語の文章です。今日は天気がいい"]  # made up for the test
    assert language.identified_documents(spark.createDataFrame([(k, t) for k, t in enumerate(noise)], "doc_id long, text string"), model).count() == 0


def test_fingerprints_within_radius_equal_brute_force(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(128) for _ in range(30)]
    near = [b ^ sum(1 << k for k in rng.sample(range(128), rng.randint(0, 5))) for b in base]
    near += [b ^ sum(1 << k for k in rng.sample(range(128), rng.randint(6, 24))) for b in base * 4]
    table = spark.createDataFrame([(f"{x:032x}",) for x in base + near] + [(None,)], "fingerprint string")
    for radius in (0, 3, fingerprints.RADIUS):
        got = sorted(tuple(r) for r in fingerprints.within_radius(table, table, radius).collect())
        assert got == sorted({(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in base + near for b in base + near if (a ^ b).bit_count() <= radius})


def test_keys_of_a_search_are_never_broadcast(spark, tmp_path):
    """A small file of fingerprints gives over a thousand times as many keys."""
    path = str(tmp_path / "fingerprints")
    spark.createDataFrame([(f"{k:032x}",) for k in range(50)], "fingerprint string").write.parquet(path)
    found = fingerprints.within_radius(spark.read.parquet(path), spark.read.parquet(path))
    assert len(found.collect()) > 50
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_edited_copies_are_within_the_search_radius(spark):
    """Made-up texts of 300 words and copies with six words changed."""
    rng, rows = random.Random(4), []
    for k in range(100):
        words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        rows.append((" ".join(words), " ".join("changed" if i % 50 == 25 else w for i, w in enumerate(words))))
    marked = fingerprints.add_fingerprints(spark.createDataFrame(rows, "text string, edited string"), {"text": "fingerprint", "edited": "other"}).cache()
    found = fingerprints.within_radius(marked, marked.selectExpr("other as fingerprint"))
    assert found.join(marked, (found.query == marked.fingerprint) & (found.fingerprint == marked.other)).count() >= 95


def test_equal_texts_have_equal_fingerprints(docs):
    rows = {r.doc_id: r.f for r in fingerprints.add_fingerprints(docs, {"text": "f"}).collect()}
    assert rows[3] == rows[4] and rows[7] == rows[8] == "0" * 32
    assert (int(rows[5], 16) ^ int(rows[6], 16)).bit_count() < 20


def test_codes_are_prefix_free_and_decode_in_blocks():
    rng = np.random.default_rng(1)
    ids = (rng.pareto(0.4, 20_000) * 3).astype(np.int64) % 5000
    used, counts = np.unique(ids, return_counts=True)
    for limit in (13, 18):
        bits = tokens.code_lengths(counts, limit)
        assert bits.max() <= limit and (0.5 ** bits).sum() == pytest.approx(1)
        code = tokens.Code(used, bits)
        parts = [ids[:1], ids[1:257], ids[257:9000], ids[9000:]]
        blocks = [code.encode(p) for p in parts]
        assert (code.decode([b for b, _ in blocks], [o for _, o in blocks], [len(p) for p in parts]) == ids).all()
    assert (tokens.unpack_ids(tokens.pack_ids(np.array([0, 70_000, 5]))) == [0, 70_000, 5]).all()


def test_page_text_leaves_out_template_regions_and_markup(spark):
    def page(k):
        return (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li>menu {k}</li></ul></nav>"
                f"<div class='ad box'>buy {k}</div><div>Same line on all pages</div><article><h1>Title {k}</h1><p>One &amp;\n two {k}<p>Three<br>four"
                f"<div class='comments'><p>reader {k}</p></div></article><footer>foot</footer></body></html>")
    rows = [(k, f"https://made.up/{k}", page(k)) for k in range(6)] + [(6, None, None), (7, "x", ""), (8, "https://other/", "<p>bare <b>text")]
    got = {r.page_id: (r.text, r.n_chars) for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(6):
        assert got[k][0] == f"Title {k}\nOne & two {k}\nThree four"
    assert got[6] == got[7] == ("", 0) and got[8] == ("bare text", 9)


def test_page_text_keeps_titles_beside_the_longest_container(spark):
    """Made-up pages without an article element."""
    def page(k):
        return (f"<body><div class='page'><h1>Title {k}</h1><div class='lead'>Lead {k}</div><div class='text'><p>{f'long text {k} ' * 50}</p></div>"
                "<div>Same line on all pages</div></div></body>")
    rows = [(k, f"https://made.up/{k}", page(k)) for k in range(6)]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Title {k}\nLead {k}\n" + " ".join([f"long text {k}"] * 50) for k in range(6)}


def test_audit_finds_exactly_the_damaged_records(spark):
    rows = [("a" if k % 3 else "b", k * 1000, 1000, f"h{k}") for k in range(300)]
    other = [(f, o, n, "bad" if o == 7000 else h) for f, o, n, h in rows if o != 150_000] + [("b", 999_999, 5, "new")]
    a, b = (spark.createDataFrame(x, "file string, offset long, length long, hash string") for x in (rows, other))
    got = {tuple(r) for r in fixity.audit(a, b, range_bytes=4000, fanout=4).collect()}
    assert got == {("a", 7000, 1000, "changed"), ("b", 150_000, 1000, "missing"), ("b", 999_999, 5, "extra")}
    assert fixity.audit(a, a, range_bytes=4000, fanout=4).count() == 0 and fixity.audit(a.limit(0), a.limit(0)).count() == 0


def test_scores_rise_with_what_other_texts_share(spark):
    rows = [(1, "one two three four"), (2, "one two three four five"), (3, "six seven eight nine"), (4, None), (5, "")]
    got = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # made-up texts: "one" is seen once elsewhere among 13 words, each further word surely follows
    assert got[1].log_score == pytest.approx(np.log(1 / 13 * 0.16) + np.log(0.4))
    assert got[3].per_word < got[2].per_word < got[1].per_word
    assert (got[4].n_words, got[4].log_score, got[5].n_words) == (0, None, 0)


def test_scores_equal_brute_force_over_many_blocks_and_parts(docs, monkeypatch):
    monkeypatch.setattr(language_model, "PART_GRAMS", 5000)
    monkeypatch.setattr(language_model, "TEXT_BYTES", 3000)
    texts = [words_of(r[1]) for r in made_up_rows()]
    def grams(w):
        return Counter(tuple(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    everything = sum((grams(w) for w in texts), Counter())
    total, expected = sum(map(len, texts)), []
    for r, w in zip(made_up_rows(), texts):
        own, score = grams(w), 0.0
        others = lambda *g: everything[g] - own[g]
        for i in range(len(w)):
            for n in range(min(3, i + 1), 0, -1):
                g = tuple(w[i - n + 1:i + 1])
                if n > 1 and others(*g) and others(*g[:-1]):
                    score += np.log(others(*g) / others(*g[:-1])) + (3 - n) * np.log(0.4)
                    break
                if n == 1:
                    score += np.log(max(others(*g), 0.5) / total) + 2 * np.log(0.4)
        expected.append((r[0], len(w), pytest.approx(score) if w else None))
    rows = language_model.score_documents(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.log_score) for r in rows) == sorted(expected, key=lambda x: x[0])
