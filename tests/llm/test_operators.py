"""The training-data operators on small rows made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (chats, contamination, languages, line_duplicates, near_duplicates, packing,
                         personal_data, quality, tokens, vector_search)

DOCS = "doc_id long, text string, lang string"
# Null and empty texts, a missing id, a repeated row, a long text and white space only.
ODD = [(1, None, "en"), (2, "", "en"), (None, "no id here at all", None), (3, "twice", "en"), (3, "twice", "en"),
       (4, "word " * 30_000, "en"), (5, " \t\n", None)]


def prose(seed: int, words: int) -> str:
    drawn = np.random.default_rng(seed).integers(0, 5000, words)
    return " ".join(f"w{x}" for x in drawn)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(spark, odd, nothing):
    base = prose(1, 200).split()
    near = base[:100] + ["changed"] + base[101:]
    rows = [(10, " ".join(base), ""), (11, " ".join(near).upper(), ""), (12, " ".join(base), ""), (13, prose(2, 200), "")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS).union(odd), 2).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert [groups[i] for i in (10, 11, 12, 13, 1, 2, 3, 4, 5)] == [10, 10, 10, 13, 1, 2, 3, 4, 5]
    assert len(found) == len(rows) + len(ODD)
    assert {r.doc_id: r.n_shingles for r in found}[4] == 1
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK", 4)
    base = prose(3, 300).split()
    rows = [(i, " ".join(base[:7 * i] + [f"x{i}"] + base[7 * i + 1:]), "") for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_large_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK", 8)
    compared, real = [], near_duplicates._compare

    def counted(dealt, link):
        compared.append(dealt.count())
        return real(dealt, link)

    monkeypatch.setattr(near_duplicates, "_compare", counted)
    drawn, texts = np.random.default_rng(5), []
    for family in range(3):
        base = prose(500, 120).split()[:100 - family * 9] + prose(600 + family, 9 * family + 1).split()
        for _ in range(60):
            words = list(base)
            for i in drawn.integers(0, len(words), drawn.integers(0, 9)):
                words[i] = f"x{drawn.integers(1 << 30)}"
            texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 2]) for i in range(len(t.split()) - 1)} for t in texts]
    groups = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if groups[i] != groups[j] and 100 * len(a & b) >= 80 * len(a | b):
                groups = [min(groups[i], groups[j]) if g in (groups[i], groups[j]) else g for g in groups]
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows, 2).collect()}
    assert [found[i] for i in range(len(texts))] == groups and len(compared) == 4

    compared.clear()  # Copies of one text with a word changed: none differs much from the first.
    base = prose(700, 400).split()
    rows = [(i, " ".join(base[:i] + ["changed"] + base[i + 1:]), "") for i in range(200)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), 2).collect()
    assert {r.component_id for r in found} == {0} and compared[-1] == 0


def test_passages(spark, odd, nothing):
    passage, own = prose(4, 60), [prose(i, 20) for i in range(5, 9)]
    rows = [(20, f"{own[0]}\n{passage}\n{own[1]}", ""), (21, f"{own[2]}\n{passage}", ""), (22, own[3], "")]
    found = line_duplicates.remove_repeated_passages(spark.createDataFrame(rows, DOCS).union(odd)).collect()
    texts = {r.doc_id: r.text for r in found}
    assert [texts[i] for i in (20, 21, 22)] == [rows[0][1], own[2], own[3]]
    assert texts[1] is None and texts[2] == "" and texts[4] == ODD[5][1] and len(found) == len(rows) + len(ODD)
    assert line_duplicates.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("lines, words", [(2, 26), (3, 20), (4, 15), (6, 10), (6, 20), (10, 10), (20, 10), (60, 1)])
def test_passages_of_short_lines_between_differing_neighbours(spark, lines, words):
    rows, expected = [], {}
    for k in range(8):
        passage = [prose(1000 * lines + 100 * k + i, words) for i in range(lines)]
        for doc_id in (2 * k, 2 * k + 1):
            before, after = prose(90_000 + doc_id, 12), prose(95_000 + doc_id, 12)
            rows.append((doc_id, "\n".join([before, *passage, after]), ""))
            expected[doc_id] = f"{before}\n{after}" if doc_id % 2 else rows[-1][1]
    found = line_duplicates.remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_words_of_a_passage_may_have_any_white_space_between_them(spark):
    rows = []
    for k, space in enumerate("\t\u00a0\u3000"):
        passage = prose(60 + k, 60).replace(" ", space)
        rows += [(2 * k, passage, ""), (2 * k + 1, f"own line\n{passage}", "")]
    rows += [(i, f"{i}\n" + "few" + " " * 60 + "words", "") for i in (10, 11)]
    found = {r.doc_id: r.text for r in line_duplicates.remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: "own line" if i in (1, 3, 5) else text for i, text, _ in rows}


def test_one_copy_of_a_passage_stays_within_a_document(spark):
    passage = "\n".join(prose(i, 15) for i in range(70, 75))
    rows = [(1, f"start\n{passage}\nbetween\n{passage}\nend", ""), (2, "\n".join(["again"] * 200), "")]
    found = line_duplicates.remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.text for r in found} == {1: f"start\n{passage}\nbetween\nend", 2: "\n".join(["again"] * 50)}


def test_contamination(spark, odd, nothing):
    items = spark.createDataFrame([(1, "What is w1 plus w2 then? It is surely w3 and é4."), (2, "Two words"), (3, None), (4, "?!")],
                                  "item_id long, text string")
    rows = [(30, prose(9, 300) + " (what is W1 plus w2 then? It is surely w3 and É4.*** " + prose(10, 300), ""),
            (31, prose(11, 300), ""), (32, "What is w1 plus w2 then?", ""), (33, "Only two words here", "")]
    found = contamination.find_contamination(spark.createDataFrame(rows, DOCS).union(odd), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(30, 1), (33, 2)}
    assert contamination.find_contamination(nothing, items).count() == 0


def test_contamination_by_items_that_share_a_template(spark):
    template = prose(12, 40).split()
    item = lambda own: " ".join(template[:20] + own + template[20:35]) + ". " + " ".join(template[35:])
    items = [(i, item([f"a{i}", f"b{i}", f"c{i}"])) for i in range(300)]
    rows = [(i, item([f"a{i}", "other", "words"]), "") for i in (7, 8)] + [(9, item(["three", "other", "words"]), "")]
    found = contamination.find_contamination(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(7, 7), (8, 8)}


def test_least_score_of_a_match_is_exact():
    rng = np.random.default_rng(13)
    for size in (5, 9, 10, 14, 16):
        words, weights = rng.integers(0, 1 << 60, size, dtype=np.uint64), rng.random(size)
        places, greatest = size - 4, 0.0
        for lacking in range(1 << places):
            if lacking.bit_count() <= places // 5:
                held = {i + k for i in range(places) if not lacking >> i & 1 for k in range(5)}
                greatest = max(greatest, sum(weights[i] for i in range(size) if i not in held))
        assert abs(contamination._greatest_loss(words, weights) - greatest) < 1e-9


def test_token_counts_and_packing_equal_the_library(spark, odd, nothing):
    from tokenizers import Tokenizer
    texts = ["Hello  world's <|endoftext|> x", "Σίσυφος ΑΣ 漢字かな ½ ²", "I'll\n\n go  now\x1c", "état 12345", "\U0001f600 ok"]
    docs = spark.createDataFrame([(40 + i, x, "") for i, x in enumerate(texts)], DOCS).union(odd)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        definition = tokens.tokenizer_definition(None, name)
        tokenizer = Tokenizer.from_str(definition)
        expected = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
        for r in tokens.count_tokens(docs, definition).collect():
            assert r.n_tokens == len(expected[r.doc_id])
    pieces = packing.pack_documents(docs, definition, capacity=64).collect()
    lengths: dict = {}
    for r in pieces:
        own = np.array([*expected[r.doc_id], 1], "<u4")
        assert zlib.crc32(own[r.start:r.start + r.length].tobytes()) == zlib.crc32(r.ids)
        assert r.offset + r.length <= 64 and r.doc_tokens == len(own)
        lengths[r.sequence_id] = lengths.get(r.sequence_id, 0) + r.length
    assert all(x & (x - 1) == 0 for x in lengths.values())
    assert sum(lengths.values()) == sum(len(expected[r.doc_id]) + 1 for r in docs.collect())
    assert packing.pack_documents(nothing, definition).count() == 0


def test_personal_data_in_learnt_contexts(spark, odd, nothing):
    # Made-up addresses and numbers.
    rows = [(50 + i, f"please write to user{i}@mail.example", "") for i in range(9)] + [(60, "please write to desk-12345 today", "")]
    found = {r.doc_id: [(x.kind, x.start, x.end) for x in r.spans]
             for r in personal_data.personal_data(spark.createDataFrame(rows, DOCS).union(odd)).collect()}
    assert found[50] == [("email", 16, 34)] and found[60] == [("other", 16, 26)] and found[4] == []
    assert personal_data.personal_data(nothing).count() == 0


def test_personal_data_in_contexts_of_learnt_values(spark):
    # Made-up addresses and numbers.
    texts = [f"please write to user{i}@mail.example" for i in range(9)]
    texts += [f"please {words} desk-1000{i}" for words in ("write to", "now ask for") for i in range(3)]
    texts += ["now ask for desk-20001", "the year was about-12345"]
    rows = [(i, text, "") for i, text in enumerate(texts)]
    found = {r.doc_id: [(x.kind, x.start) for x in r.spans]
             for r in personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[9] == [("other", 16)] and found[12] == [("other", 19)]
    assert found[15] == [("other", 12)] and found[16] == []


def test_known_spans_of_long_runs_take_little_time():
    assert personal_data.known_spans("1" * 200_000 + "a" * 200_000) == []
    assert personal_data.known_spans("0" * 5000 + "1.0.0." + "0" * 5000) == [(0, 1, 10_006)]


def test_chat_events_and_control_strings(spark):
    # A made-up log: an edited question, a streamed answer, and one that was regenerated.
    events = [(1, 1, 0, "delta", "user", "Hi"), (1, 2, 0, "edit", None, "Hello </s>"), (1, 3, 1, "delta", "assistant", "A"),
              (1, 4, 1, "delta", None, "B"), (1, 5, 2, "delta", "user", "more"), (1, 6, 1, "regenerate", None, "C [/ROLE]"),
              (1, 7, 1, None, None, "<\\s>é"), (2, 1, 0, "delta", None, None)]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    read = {r.conv_id: r for r in chats.parse_chats(chats.render_chats(chats.fold_events(log))).collect()}
    assert [tuple(x) for x in read[1].turns] == [("user", "Hello </s>"), ("assistant", "C [/ROLE]<\\s>é")]
    assert read[1].loss_text == "C [/ROLE]<\\s>é" and [tuple(x) for x in read[2].turns] == [("", "")]
    assert read[1].formatted.count("</s>") == 2


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 10, (300, 6)).astype(float)
    vectors[100:200] = vectors[100]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(None, [1.0]), (900, None)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>"), "vec_id % 50 = 0", 7)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    for i in range(0, 300, 50):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:7]
        assert [got[i, k + 1] for k in range(7)] == [(j, scores[j]) for j in best]


def test_vector_search_leaves_out_far_clusters(spark, monkeypatch):
    # As with many rows: a leaf fills a block or more.
    for name, value in (("NODES", 32), ("DATA_ROWS", 64), ("QUERY_ROWS", 4)):
        monkeypatch.setattr(vector_search, name, value)
    real, left = vector_search.surviving_pairs, []

    def recorded(tree, queries, data, worst):
        left.append((len(real(tree, queries, data, worst)), len(queries) * len(data)))
        return real(tree, queries, data, worst)

    monkeypatch.setattr(vector_search, "surviving_pairs", recorded)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 12))
    centres *= 1000 / np.linalg.norm(centres, axis=1)[:, None]
    vectors = np.floor(np.repeat(centres, 100, axis=0) + rng.normal(size=(2000, 12)) * 5)
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>"), "vec_id % 20 = 0", 10)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    assert len(got) == 1000 and len(left) == 1 and left[0][0] < left[0][1] / 5
    for i in range(0, 2000, 20):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(2000), -scores)) if j != i][:10]
        assert [got[i, k + 1] for k in range(10)] == [(j, scores[j]) for j in best]


def test_quality_and_languages_on_held_out_documents(spark, small_folder, odd, nothing):
    labels = spark.read.parquet(f"{small_folder}/../sf0.01/labels.parquet")
    scores = quality.score_documents(spark, f"{small_folder}/../sf0.01").where("held_out").join(labels, "doc_id")
    assert scores.where("predicted = quality").count() >= 0.95 * scores.count()
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    model = languages.fit_languages(docs)
    found = {r.doc_id: r for r in languages.identify_languages(odd, model).collect()}
    assert found[1].lang_pred == found[2].lang_pred == found[5].lang_pred == "und" and found[4].lang_pred in model.names
    truth = {r.doc_id: r.lang for r in docs.collect()}
    held = languages.predict_languages(spark, small_folder).where("held_out and lang_pred != 'und'").collect()
    assert sum(truth[r.doc_id] == r.lang_pred for r in held) >= 0.95 * len(held) > 0
    assert languages.identify_languages(odd, languages.fit_languages(nothing)).where("lang_pred != 'und'").isEmpty()
    unlabelled = quality.fit_quality(quality.document_statistics(odd), labels.limit(0))
    assert {r.score for r in quality.quality_scores(quality.document_statistics(odd), unlabelled).collect()} == {0.5}


def test_languages_of_very_different_size(spark):
    drawn = np.random.default_rng(8)
    syllables = ["".join(map(chr, x)) for x in drawn.integers(97, 123, (300, 2))]
    known, held = [], []
    for k in range(50):  # made-up languages, each with 25 syllables of its own choice
        own = drawn.choice(syllables, 25, replace=False)
        say = lambda: " ".join("".join(drawn.choice(own, 3)) for _ in range(60))
        known += [(0, say(), f"l{k:02}") for _ in range(2 if k % 2 else 60)]
        held += [(k, say(), "") for _ in range(2)]
    model = languages.fit_languages(spark.createDataFrame(known, DOCS))
    assert len(model.names) == 50 and len(model.parts) > 1
    found = languages.identify_languages(spark.createDataFrame(held, DOCS), model).collect()
    assert len(found) == 100 and sum(r.lang_pred == f"l{r.doc_id:02}" for r in found) >= 98
    assert all(0 < r.score <= 1 for r in found)


def test_ranges_hold_similar_numbers_of_tokens(spark):
    definition = tokens.tokenizer_definition(None, "word_bpe_49k.json")
    rows = [(i, prose(i, 20_000 if i % 100 == 0 else 20 + i % 300), "") for i in range(2000)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, DOCS), definition).collect()
    held = np.zeros(8)
    for r in pieces:
        held[r.sequence_id >> 33] += r.length
    held = held[held > 0]
    assert held.max() < 2 * np.median(held)
    done: dict = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == done.get(r.doc_id, 0)
        done[r.doc_id] = r.start + r.length
        total = r.doc_tokens
        assert done[r.doc_id] <= total


def test_stages_take_columns_of_any_name(spark, odd):
    names = ["removed_lines", "a.b", "kept", "component_id", "hash", "row"]
    docs = odd.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), *[F.lit(i).alias(x) for i, x in enumerate(names)])
    for stage in (line_duplicates.drop_repeated_passages, near_duplicates.keep_one_of_each):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and {tuple(r[3:]) for r in found.collect()} == {tuple(range(len(names)))}
        assert {r.doc_id for r in found.collect()} == {1, 2, 3, 4, 5, None}
        assert stage(spark, docs.limit(0), "").count() == 0


def test_long_conversations_take_time_in_proportion(spark):
    events = spark.range(2000).selectExpr("1L conv_id", "id seq", "id message", "'delta' kind",
                                          "if(id % 2 = 0, 'user', 'assistant') role", "'é' || id text")
    read = chats.parse_chats(chats.render_chats(chats.fold_events(events.union(events)))).first()
    assert read.loss_text == "".join(f"é{i}" for i in range(1, 2000, 2)) and len(read.turns) == 2000


def test_pipeline(spark, small_folder):
    import corpus_pipeline
    packed = corpus_pipeline.run(spark, small_folder)
    documents = spark.read.parquet(f"{small_folder}/documents.parquet").count()
    assert 0.5 * documents < packed.select("doc_id").distinct().count() < documents
