"""The corpus operators against brute-force versions and on odd rows."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from runoff.llm import decontamination, langid, lines, neighbours, packing, repeats, sharding, simhash, toxicity, urls


def test_simhash_components(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    values = np.array([r.fingerprint for r in rows]).view(np.uint64)
    linked = np.bitwise_count(values[:, None] ^ values) <= 2
    ids = np.array([np.inf if r.doc_id is None else r.doc_id for r in rows])
    for _ in rows:
        ids = np.where(linked, ids, np.inf).min(axis=1)
    assert [r.component_id for r in rows] == ids.tolist()
    assert simhash.one_of_each(docs).count() == len(set(ids))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_join_everything_within_the_distance(spark):
    chance = random.Random(1)
    values = {chance.getrandbits(64) for _ in range(40)}
    values |= {v ^ (1 << chance.randrange(64)) ^ (1 << chance.randrange(64)) for v in values for _ in range(4)}
    values = np.array(sorted(values), np.uint64)
    found = simhash.links(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")).toPandas()
    a, b = (found[c].to_numpy(np.int64).view(np.uint64) for c in "ab")
    assert (np.bitwise_count(a ^ b) <= 2).all()
    groups = {v: v for v in values.tolist()}
    for x, y in zip(a.tolist(), b.tolist()):
        old, new = groups[x], groups[y]
        groups = {k: new if g == old else g for k, g in groups.items()}
    assert all(groups[x] == groups[y] for x in groups for y in groups if (x ^ y).bit_count() <= 2)


def test_repeats_match_brute_force(spark):
    chance = random.Random(2)
    text = lambda n: "".join(chance.choice("abcdé ") for _ in range(n))
    shared = text(500)
    texts = [text(80) + shared + text(90), text(50) + shared[:430] + text(20), shared, text(700), None, "", "ab" * 600]
    texts += [texts[3], text(30) + shared[60:] + text(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    expected = {}
    for n, d in enumerate(data):
        covered = {j for i in range(len(d) - 399) if seen[d[i : i + 400]] > 1 for j in range(i, i + 400)}
        expected[n] = hashlib.sha256(bytes(c for i, c in enumerate(d) if i not in covered)).hexdigest()
    assert {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in repeats.without_repeats(docs).collect()} == expected


def test_split_subtrees_cover_the_same(spark):
    chance = random.Random(3)
    shared = "".join(chance.choice("abcd") for _ in range(450))
    rows = [(i, "".join(chance.choice("abcd") for _ in range(40)) + shared + str(i) * 30) for i in range(12)]
    keyed = spark.createDataFrame(rows, "doc_id long, text string").select("text", F.xxhash64("text").alias("text_hash"))
    contexts, suffixes = repeats.surroundings(keyed)
    suffixes = suffixes.cache()
    cover = lambda subtree: {(r.text_hash, i) for r in repeats.spans(suffixes, subtree).unionByName(contexts).collect() for i in range(r.start, r.end)}
    assert cover(2) == cover(1000)


def test_lines_match_brute_force(spark):
    chance = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(60):
        own = [chance.sample(words, chance.randrange(1, 25)) for _ in range(3)]
        if rows:
            own.append(chance.choice(rows)[1].split("\n")[0].split()[:-1] or ["w"])
        rows.append((i, "\n".join(" ".join(x) for x in own)))
    earlier, expected = [], set()
    for i, text in rows:
        for n, line in enumerate(text.split("\n")):
            own = set(line.split())
            if not any(len(own & x) >= 0.8 * len(own | x) for x in earlier):
                expected.add((i, n))
            earlier.append(own)
    found = lines.first_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.line) for r in found.collect()} == expected


def test_all_links_between_lines_are_found(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[:-1]), " ".join(words[1:]), " ".join(words[::-1]) + "\nalone", " ", None]
    chance = random.Random(10)
    texts += ["\n".join(" ".join(chance.sample(words, chance.randrange(14, 20))) for _ in range(3)) for _ in range(20)]
    sets = {(i, n): frozenset(own) for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n")) if (own := x.split())}
    similar = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    rows = lines.linked_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    found = {(r.doc_id, x.line): x for r in rows for x in r.lines}
    assert {k: x.links for k, x in found.items()} == {k: sum(similar(own, x) for x in set(sets.values()) - {own}) for k, own in sets.items()}
    assert len({x.class_id for x in found.values()}) == len(set(sets.values())) and found[0, 0].class_id == found[3, 0].class_id
    first = {k for k, own in sets.items() if not any(similar(own, x) for at, x in sets.items() if at < k)}
    assert {(r.doc_id, n) for r in rows for n in r.kept} == first


def test_families_of_similar_lines_are_linked_without_a_list_of_pairs(spark, monkeypatch):
    texts = [" ".join([*(f"w{i}" for i in range(30)), f"own{n}"]) for n in range(300)]
    found, matched = [], lines.matched_postings

    def watched(*args):
        found.append(matched(*args))
        return found[-1]

    monkeypatch.setattr(lines, "matched_postings", watched)
    rows = lines.linked_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, x.links) for r in rows for x in r.lines} == {(i, 299) for i in range(300)}
    assert [r.doc_id for r in rows if r.kept] == [0]
    assert all(x.count() <= 7 * 300 for x in found)


def test_frequent_words_and_shared_counters_lose_no_line(spark, monkeypatch):
    monkeypatch.setattr(lines, "GROUP", 4)
    monkeypatch.setattr(lines, "COUNTERS", 8)
    test_lines_match_brute_force(spark)
    test_all_links_between_lines_are_found(spark)


def test_very_long_texts_lose_repeated_lines(spark):
    own = [f"line{i} has{i} its{i} words{i}" for i in range(100_000)]
    docs = spark.createDataFrame([(1, "\n".join(own[:50])), (2, "\n".join([*own, " "]))], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.deduplicate_lines(docs).collect()}[2] == "\n".join([*own[50:], " "])


def test_line_removal_on_odd_rows(docs):
    kept = lines.deduplicate_lines(docs)
    assert kept.columns == docs.columns
    texts = {(r.doc_id, r.text) for r in kept.collect()}
    assert {(0, None), (1, ""), (2, " \n ")} <= texts and 7 not in {i for i, _ in texts}


def test_packing_places_every_token_once(docs):
    rows = packing.pack(packing.tokenize(docs, packing.read_vocabulary())).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= packing.CAPACITY and len(fill) <= -(-sum(fill.values()) // packing.CAPACITY) + 1


def test_added_tokens_in_texts_stay_whole(spark):
    texts = ["a<|endoftext|>b", "a b", "<|startoftext|> a"]
    ids = [[320, 49407, 321], [320, 321], [49406, 320]]
    found = packing.tokenize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), packing.read_vocabulary()).collect()
    expected = {i: (len(x) + 1, zlib.crc32(np.array([*x, packing.END_OF_TEXT], np.uint32).tobytes())) for i, x in enumerate(ids)}
    assert {r.doc_id: (r.length, r.ids_crc32) for r in found} == expected


def test_islands_never_need_more_sequences_than_best_fit():
    chance = random.Random(5)
    lengths = [chance.randrange(900, 2600) for _ in range(150)]
    start = packing.Packing(lengths, 4096).best_fit(range(150)).numbers()
    best = packing.evolve(lengths, [start], 1)
    fill = Counter()
    for n, i in zip(lengths, best):
        fill[i] += n
    assert max(fill.values()) <= 4096 and len(fill) <= max(start) + 1


def test_url_verdicts(spark):
    addresses = ["http://WWW.Example.com/en/a?b", "https://a.example.com/en/", "http://x.net/fr/1#t", "http://x.net?/es/", "http://example.com", "none", None, "http://comx/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(addresses)], "page_id long, url string, rule string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge(pages).collect()}
    assert found[0] == ("www.example.com/en/", "allow") and found[1] == ("example.com/en/", "block") and found[2] == ("net/fr/", "block")
    assert all(found[i] == (None, "allow") for i in range(3, 8))


def test_cascade_is_exact_for_the_universe(spark):
    universe = spark.range(20_000).select(urls.hashes(F.col("id").cast("string")).alias("h")).select("h.*")
    listed = spark.range(0, 20_000, 7).select(urls.hashes(F.col("id").cast("string")).alias("h")).select("h.*")
    cascade, all_keys = urls.cascade(listed, universe), universe.toPandas()
    assert cascade.listed(all_keys["a"].to_numpy(), all_keys["b"].to_numpy()).tolist() == [i % 7 == 0 for i in range(20_000)]


def test_filters_are_gathered_without_an_object_per_word(spark):
    before = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    tracemalloc.start()
    try:
        found = urls.bloom(spark.range(1 << 19).selectExpr("xxhash64(id) AS a", "id AS b"), 1 << 19, 0.01, 1)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", before)
    assert most < 8 * found.words.nbytes


def test_neighbours_reach_nearly_all_of_brute_force(spark):
    vectors = np.random.default_rng(6).normal(size=(600, 16)).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0"), shard_nodes=300).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q, own in found.groupby("query_id"):
        near = np.round(unit @ unit[q], 9)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(600), -near))[:5]) & set(own["vec_id"]))
    assert len(found) == 60 and hits >= 54


def test_shards_fit_even_with_a_hot_key(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"), F.lit(10).alias("size"))
    found = sharding.assign(rows, "k", "size", 500).toPandas()
    assert len(found) == 3000 and found.groupby("shard")["size"].sum().max() <= 500
    assert sharding.assign(rows.limit(0), "k", "size", 500).count() == 0


def test_only_oversized_buckets_are_split(spark):
    chance = random.Random(16)
    rows = [(chance.choice([None, 7, chance.randrange(10**6)]), chance.choice([None, 1, 5, 30]), "clash") for _ in range(3000)] + [(1, 9000, "clash")]
    found = sharding.assign(spark.createDataFrame(rows, "k long, size long, cell string"), "k", "size", 400).toPandas()
    assert len(found) == 3001 and set(found["cell"]) == {"clash"}
    sizes = found.fillna({"size": 0}).groupby("shard")["size"].agg(["sum", "count"])
    fits = lambda name: (own := sizes[sizes.index.str.startswith(name)])["sum"].sum() <= 400 or own["count"].sum() == 1
    assert all(fits(name) and not fits(name[:-1]) for name in sizes.index)


def test_wand_finds_what_plain_scoring_finds():
    chance = random.Random(7)
    words = [f"w{int(chance.paretovariate(0.7))}" for _ in range(4000)]
    index = decontamination.Index([(i, " ".join(chance.sample(words, 12))) for i in range(150)], 0.5)
    for _ in range(100):
        terms = {index.terms.get(w, 0) for w in chance.sample(words, 60)}
        scores = Counter()
        for t in terms:
            scores.update(dict(zip(index.postings[t].items, index.postings[t].impacts)))
        assert {i for i, _ in index.above_threshold(terms)} == {i for i, s in scores.items() if s >= 0.5}


def test_leaks_are_found_and_dropped(spark, docs):
    item = "Which planet is the largest of them all in our solar system? It is the planet Jupiter by far."
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    leaked = docs.limit(1).select(F.lit(99).cast("long").alias("doc_id"), F.lit("intro " * 300 + item.upper() + " end").alias("text"), *docs.columns[2:])
    both = docs.unionByName(leaked)
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(both, benchmark).collect()] == [(99, 1)]
    assert decontamination.uncontaminated(both, benchmark).count() == docs.count()


@pytest.mark.parametrize("old,new,found", [
    ("planet Jupiter", "giant Jupiter", True),
    ("largest of", "biggest of", True),
    (" It is the planet Jupiter by far.", " Nobody in the room had an idea.", False),
])
def test_near_copies_of_short_items_are_found(old, new, found):
    item = "Which planet is the largest of them all in our solar system? It is the planet Jupiter by far."
    others = [(i, f"Other{i} question{i} about{i} it? It is the answer{i}.") for i in range(2, 9)]
    index = decontamination.Index([(1, item), *others])
    assert list(index.search("intro " * 50 + item.replace(old, new) + " and so on" * 20)) == [0] * found


def test_near_copies_of_long_items_are_found():
    question, answer = " ".join(f"q{i}" for i in range(31)), "a0 a1 a2 a3"
    index = decontamination.Index([(1, f"{question}? {answer}.")])
    assert list(index.search(f"intro {question} a0 a1 x a3 end")) == [0]


def test_languages_on_held_out_text(spark):
    chance = random.Random(8)
    make = lambda parts: " ".join("".join(chance.choices(parts, k=chance.randrange(1, 4))) for _ in range(30))
    parts = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "ver"]}
    rows = [(i, make(parts[lang]), lang) for i in range(120) for lang in parts]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.train(table.where("doc_id < 80"))
    found = langid.identify(table.where("doc_id >= 80"), model)
    assert found.where("lang_pred = lang").count() == 80
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "½ ² Ⅳ"), (4, "")], "doc_id long, text string")
    assert {r.lang_pred for r in langid.identify(odd, model).collect()} == {"und"}
    assert {r.lang_pred for r in langid.identify(odd, langid.train(table.limit(0))).collect()} == {"und"}


def test_vowel_signs_belong_to_their_word():
    assert langid.LETTERS.findall("हिन्दी x²y, l'été a\u0301_b 9") == ["हिन्दी", "x", "y", "l", "été", "a\u0301", "b"]


def test_models_of_large_corpora_keep_rare_ngrams(spark):
    table = spark.createDataFrame([(1, "ka to " * 400_000 + "zyx", "aa")], "doc_id long, text string, lang string")
    (known,), (unknown,) = langid.train(table).log2(["zyx", "xzy"])[0]
    assert known > unknown + 5


def test_rare_languages_get_their_own_rejection_limits(spark, tmp_path):
    chance = random.Random(11)
    make = lambda parts: " ".join("".join(chance.choices(parts, k=2)) for _ in range(6))
    rows = [(i, make(["ka", "to", "mi"]), "aa") for i in range(17_000)] + [(i, make(["sch", "ung", "ein", "ver"]), "bb") for i in range(17_000, 17_030)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = langid.document_languages(spark, str(tmp_path)).where("doc_id >= 17000 and not held_out")
    assert found.where("lang_pred = 'bb'").count() == found.where("accepted").count() == found.count()


@pytest.mark.parametrize("word,kind", [("idiot", 1), ("idioot", 2), ("idot", 2), ("idixt", 2), ("xdiot", 0), ("idi", 0), ("moronic", 1), ("known", 0)])
def test_lexicon_matches_within_one_edit(word, kind):
    assert toxicity.Lexicon(["idiot$", "moron", "knowm$"], known=["known"]).match(word) == kind


@pytest.mark.parametrize("text,hits", [
    ("you idi0t", 1), ("a st*pid idea", 1), ("so stup$d", 1), ("idiot2idiot", 2), ("plain w0rds & a_b 4 $5", 0),
])
def test_masked_insults_are_misspellings(text, hits):
    counts = np.expm1(toxicity.features(text, toxicity.Lexicon(["idiot$", "stupid$"])))
    assert round(counts.sum()) == hits


@pytest.mark.parametrize("word,kind", [
    ("f0ol", 2), ("1diot", 2), ("*diot", 2), ("st**id", 2), ("idio*", 2), ("f**l", 0), ("t00l", 0), ("c0ol", 0), ("2nd", 0), ("id10ms", 0),
])
def test_masking_signs_stand_for_any_letter(word, kind):
    lexicon = toxicity.Lexicon(["fool$", "idiot$", "stupid$"])
    assert toxicity.WORDS.findall(f"so {word}, he") == ["so", word, "he"]
    assert lexicon.match(word) == kind


def test_toxicity_learns_terms_and_reads_quotes(spark):
    chance = random.Random(9)
    words = [f"{a}{b}" for a in ("lor", "mip", "sat", "dol") for b in ("em", "sum", "ra", "ti", "no")]
    rows = []
    for i in range(400):
        own = chance.choices(words, k=20)
        if i % 4 == 0:  # made-up insults
            own[chance.randrange(20)] = "blorkhead"
            own[chance.randrange(20)] = chance.choice(["blorkhead", "grumpface"])
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 300").drop("toxic"), table.select("doc_id", "toxic"))
    found = toxicity.score(table.where("doc_id >= 300"), model)
    assert found.where("predicted != toxic").count() == 0
    assert re.fullmatch("blorkhea.*", model.lexicon.entries[0])
    counts = toxicity.features('they said "you blorkhead" again', model.lexicon)
    assert counts[0] == 0 and counts[2] > 0


def test_terms_counted_in_small_parts_give_the_same_lexicon(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "COUNTED_TERMS", 16)
    test_toxicity_learns_terms_and_reads_quotes(spark)


def test_an_answer_far_from_its_question_is_no_leak():
    long_item = " ".join(f"long{i}" for i in range(3000))
    question, answer = "Which river flows through the old town of Zarnau?", "Velmitz"
    index = decontamination.Index([(1, long_item), (2, f"{question}\n{answer}")])
    filler = " ".join(f"other{i % 700}" for i in range(2500))
    found = lambda text: {index.ids[i] for i in index.search(text)}
    assert found(f"{filler} {question} {answer}. {filler}") == {2}
    assert found(f"{filler} {question} It is the {answer}.") == {2}
    assert not found(f"{question} Nobody knows. {filler} {answer}")
    assert found(f"{filler} {long_item}") == {1}
