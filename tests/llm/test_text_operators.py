"""Corpus operators on small made-up rows, against brute-force versions."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from replytone.llm import (
    language_model, near_duplicates, packing, pieces, quality_model, quality_rules, repeated_spans,
    token_counts, tokenizing, top_scores, warc)
from replytone.llm.suffix_array import suffix_array
from replytone.llm.text_arrays import buffer_of
from replytone.session import BATCH_BYTES_KEY, keep_batches_small

SCHEMA = "doc_id long, text string, lang string, score string"
ODD = ["", None, " ", "\n\n", "one", "tab\there  and there", "<|endoftext|> is text", "日本語 x", "a\x00b",
       "it's  we'll\n\n x ", "x" * 3000]


def sentence(rng, words):
    return " ".join(rng.choice(["the", "of", "river", "stone", "Light", "and", "runs", "over", "hill", "green"])
                    + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [sentence(rng, rng.randrange(60, 200)) for _ in range(30)]
    shared = sentence(rng, 60)
    near = [text.replace("river", "brook", 1) for text in base[:6]]
    return base + near + base[:3] + [f"{a} {shared} {b}" for a, b in zip(base[9:15], base[15:21])] + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_byte_bpe_ids_equal_the_tokenizer(texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizing.default_tokenizer())
    ids, offsets = tokenizing.load(tokenizing.default_tokenizer()).encode(*buffer_of(pa.array(texts)))
    for i, text in enumerate(texts):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_remembered_pieces_stay_within_their_memory(monkeypatch):
    """Made-up texts with a no-break space, each of which is one piece."""
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 100_000)
    bpe = tokenizing.ByteBpe(tokenizing.default_tokenizer())
    for i in range(60):
        bpe.encode(*buffer_of(pa.array([f"{i} {j}\u00a0" + "some words " * 100 for j in range(20)])))
        assert bpe.cached_bytes() < 250_000


def test_added_tokens_in_any_place():
    from tokenizers import Tokenizer

    plain, bpe = Tokenizer.from_file(tokenizing.default_tokenizer()), tokenizing.load(tokenizing.default_tokenizer())
    end = "<|endoftext|>"
    rows = [end, f" {end}", f"a {end} b", f"{end}{end}\n x", f"plain <|endof text", f"x{end[:-1]}", f"é {end}\u00a0", "a b"]
    ids, offsets = bpe.encode(*buffer_of(pa.array(rows)))
    for i, text in enumerate(rows):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_stretches_go_to_the_cheapest_sequence_with_room():
    rng = np.random.default_rng(4)
    lengths = np.concatenate([np.full(60, 100), rng.integers(1, 90, 300)])
    pieces = packing.assign(lengths, 128)
    # Sequences with room for 100 tokens are there for all of them, however many are fuller already.
    assert all(length == 100 for doc, _, length, *_ in pieces if doc < 60)


def test_a_block_is_encoded_in_small_parts(monkeypatch):
    encode, sizes = tokenizing.ByteBpe.encode, []
    monkeypatch.setattr(tokenizing.ByteBpe, "encode", lambda self, data, offsets: (
        sizes.append(len(data)), encode(self, data, offsets))[1])
    bpe, texts = tokenizing.load(tokenizing.default_tokenizer()), pa.array(["stone and river " * 20] * 10_000)
    ids, offsets = packing.encode(bpe, texts)
    assert len(sizes) > 1 and max(sizes) <= 1 << 20
    one = [*bpe.encode(*buffer_of(texts[:1]))[0].tolist(), packing.END_ID]
    assert ids.tolist() == one * len(texts) and offsets.tolist() == list(range(0, len(ids) + 1, len(one)))


def test_workers_get_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    before = spark.conf.get(BATCH_BYTES_KEY, None)
    try:
        spark.conf.unset(BATCH_BYTES_KEY)
        keep_batches_small(spark)
        rows = spark.range(0, 5000, 1, 1).selectExpr("repeat('river ', 600) AS text")
        found = [row["size"] for row in rows.mapInArrow(sizes, "size long").collect()]
        assert sum(found) > 5000 * 3600 and max(found) < 5 << 20
        spark.conf.set(BATCH_BYTES_KEY, "7m")
        keep_batches_small(spark)
        assert spark.conf.get(BATCH_BYTES_KEY) == "7m"
    finally:
        spark.conf.unset(BATCH_BYTES_KEY)
        if before:
            spark.conf.set(BATCH_BYTES_KEY, before)


def test_piece_ids_equal_the_library_and_decode(spark, docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECE_FILE)
    plain = SentencePieceProcessor(model_file=path)
    for row in pieces.encode(docs, path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["pieces"] == plain.encode(text) and row["decoded"] == text


def test_words_without_spaces_do_not_fill_the_memory(monkeypatch):
    """Made-up texts of one long word each are encoded like the library's, and forgotten in time."""
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(pieces, "CACHE_BYTES", 50_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECE_FILE)
    model, plain = pieces.Pieces(path), SentencePieceProcessor(model_file=path)
    for i in range(30):
        texts = [f"{i}x{j}" + "\u6587\u5b57abc" * 50 for j in range(5)]
        assert [np.frombuffer(x, np.uint32).tolist() for x in model.encode(texts)] == plain.encode(texts)
        assert sum(len(word.encode()) + len(ids) for word, ids in model.items()) <= model.held < 100_000


def test_words_that_come_again_are_remembered(monkeypatch):
    """Made-up texts share a sentence, whose words are found once, however many others are forgotten."""
    monkeypatch.setattr(pieces, "CACHE_BYTES", 5_000)
    model, learned = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECE_FILE)), Counter()
    learn = model.learn
    monkeypatch.setattr(model, "learn", lambda new: (learned.update(new), learn(new)))
    for i in range(20):
        model.encode(["the river runs over the green hill", " ".join(f"{i}x{j}" for j in range(40))])
    assert max(learned.values()) == 1 and len(model) < 200


def test_packing_keeps_every_token_once(docs, texts):
    ids, offsets = tokenizing.load(tokenizing.default_tokenizer()).encode(*buffer_of(pa.array(texts)))
    rows = packing.pack(docs, tokenizing.default_tokenizer(), 256).collect()
    parts, places = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(parts.get(r["doc_id"], b"")) // 4 and len(r["ids"]) == 4 * r["length"]
        parts[r["doc_id"]] = parts.get(r["doc_id"], b"") + r["ids"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i in range(len(texts)):
        expected = [*ids[offsets[i]:offsets[i + 1]].tolist(), packing.END_ID]
        assert np.frombuffer(parts[i], np.uint32).tolist() == expected
    for pieces_here in places.values():
        end = 0
        for offset, length in sorted(pieces_here):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0  # full, or an unpadded power of two


def test_token_histogram_answers_any_limit(docs, texts):
    _, offsets = tokenizing.load(tokenizing.default_tokenizer()).encode(*buffer_of(pa.array(texts)))
    lengths = np.diff(offsets)
    histogram = token_counts.length_histogram(docs, tokenizing.default_tokenizer())
    for row in token_counts.context_limits(histogram).collect():
        limit = row["n_tokens"]
        assert row["truncated_tokens"] == np.minimum(lengths, limit).sum()
        assert row["docs_within"] == (lengths <= limit).sum() and row["tokens_longer"] == lengths[lengths > limit].sum()
    assert token_counts.truncated_at(histogram, 77).first()[0] == np.minimum(lengths, 77).sum()


def test_suffix_array_orders_suffixes():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 5, 256):
        text = rng.integers(0, letters, 700).astype(np.uint8)
        text[400:600] = text[100:300]
        order, _ = suffix_array(text, 64)
        keys = [text.tobytes()[i:i + 64].ljust(64, b"\0") for i in order]
        assert sorted(order) == list(range(700)) and keys == sorted(keys)


@pytest.mark.parametrize("crowded", [2000, 1])
def test_repeated_strings_match_brute_force(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeated_spans, "MAX_STRETCHES", crowded)
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    for row in repeated_spans.remove(docs).collect():
        text = data[row["doc_id"]]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert row["kept"] == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert sum(b - a for a, b in row["spans"]) == gone.sum()
    cleaned = repeated_spans.clean(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(texts)


def test_cleaned_texts_have_whole_characters_and_need_one_worker_a_task(spark, capsys):
    # Both texts go on with the same first byte of different characters, so that byte repeats too.
    shared = "".join(chr(97 + i * i % 26) + str(i) for i in range(100))
    docs = spark.createDataFrame([(1, f"{shared}\u00e9 one"), (2, f"{shared}\u00e8 two"), (3, None)], "doc_id long, text string")
    cleaned = repeated_spans.clean(docs)
    assert sorted(map(tuple, cleaned.collect())) == [(1, " one"), (2, " two"), (3, "")]
    capsys.readouterr()
    cleaned.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "EvalPython" not in plan


def test_near_duplicates_find_every_close_pair(docs, texts):
    def bag(text):
        words = (text or "").replace("\n", " ").replace("\t", " ").lower().split(" ")
        words = [w for w in words if w]
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    bags = [bag(t) for t in texts]
    rows = {r["doc_id"]: r for r in near_duplicates.group(docs).collect()}
    close = [(i, j) for i in range(len(texts)) for j in range(i) if bags[i]
             and sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values())]
    assert close and all(rows[i]["group_id"] == rows[j]["group_id"] for i, j in close)
    linked = {i for pair in close for i in pair}
    assert len({r["group_id"] for i, r in rows.items() if i not in linked}) == len(texts) - len(linked)
    groups = len({r["group_id"] for r in rows.values()})
    assert sum(r["first_copy"] for r in rows.values()) == groups == near_duplicates.drop_copies(docs).count()


@pytest.mark.parametrize("edits", [6, 2])
def test_near_duplicates_beside_a_popular_text(spark, edits):
    """Texts close to one other text only stay with it, be that apart from a large group or one of its many."""
    rng = random.Random(6)
    popular = [f"w{i}" for i in range(200)]

    def edited(words, times):
        words = list(words)
        for i in rng.sample(range(len(words)), times):
            words[i] = f"e{rng.randrange(10 ** 9)}"
        return words

    rows = [edited(popular, 2) for _ in range(300)]
    for _ in range(150):
        one = edited(popular, edits)
        rows += [one, edited(one, 4)]
    rows = [" ".join(words) for words in rows]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    group = {r["doc_id"]: r["group_id"] for r in near_duplicates.group(frame).collect()}
    left, right = np.triu_indices(len(rows), 1)
    texts = np.array(rows, object)
    close = near_duplicates.similarity(pa.array(texts[left]), pa.array(texts[right])) >= near_duplicates.MIN_SIMILARITY
    shingles, owner, *_ = near_duplicates._shingles(pa.array(rows))
    bands = near_duplicates.signatures(shingles, owner, len(rows)).reshape(len(rows), near_duplicates.BANDS, -1)
    pairs = [(a, b) for a, b in zip(left[close], right[close]) if (bands[a] == bands[b]).all(axis=1).any()]
    assert pairs and not [(a, b) for a, b in pairs if group[a] != group[b]]


def test_near_duplicates_leave_texts_of_one_template_apart(spark):
    """Many texts share most of their words, but no two are similar enough; two late copies are."""
    rng = random.Random(7)
    template = [f"t{i}" for i in range(150)]
    rows = [" ".join(template + [f"u{rng.randrange(10 ** 9)}" for _ in range(22)]) for _ in range(400)]
    rows += [rows[5] + " end", rows[9].upper()]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    group = {r["doc_id"]: r["group_id"] for r in near_duplicates.group(frame).collect()}
    assert group[400] == group[5] and group[401] == group[9]
    assert len(set(group.values())) == 400


def test_near_duplicates_of_repeated_rows_and_clashing_names(spark):
    """Marking and dropping copies agree, rows without words included; no column is lost."""
    rows = [(1, "", 1), (1, "", 1), (2, None, 2), (3, "a b c d e f", 3), (3, "a b c d e f", 3), (4, "A b c d e f", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Copy_Key int")
    marked = near_duplicates.group(docs).where("first_copy").select("doc_id")
    kept = near_duplicates.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in marked.collect()) == sorted(r[0] for r in kept.collect()) == [1, 2, 3]


def test_rare_elements_leave_edits_of_one_template_unpaired(spark):
    """Each text differs from the template in two words of its own: 0.9 similar to it, 0.66 to each other."""
    rows = []
    for key in range(60):
        words = [f"t{i}" for i in range(100)]
        words[10 + key % 30], words[50 + key % 37] = f"u{key}", f"v{key}"
        rows.append((key, key, " ".join(words)))
    texts = spark.createDataFrame(rows, "key long, part long, text string")
    rare = near_duplicates._rarest(near_duplicates._elements(texts), 0.8)
    assert near_duplicates._sharing_rare(rare, 0.8).count() < len(rows)


def test_rare_elements_find_all_similar_sets(spark):
    """The search behind the leaders alone, held against all pairs."""
    rng = random.Random(9)
    base = [[f"b{n}-{i}" for i in range(60)] for n in range(4)]
    rows = []
    for key in range(160):
        words = list(base[key % 4])
        for i in rng.sample(range(60), rng.randrange(4)):
            words[i] = f"e{rng.randrange(30)}"
        rows.append((key, key // 3, " ".join(words[rng.randrange(4):])))
    texts = spark.createDataFrame(rows, "key long, part long, text string")
    rare = near_duplicates._rarest(near_duplicates._elements(texts), 0.8)
    found = {frozenset(pair) for pair in near_duplicates._sharing_rare(rare, 0.8).collect()}
    left, right = np.triu_indices(len(rows), 1)
    flat = np.array([text for *_, text in rows], object)
    close = near_duplicates.similarity(pa.array(flat[left]), pa.array(flat[right])) >= 0.8
    close = {frozenset((int(a), int(b))) for a, b in zip(left[close], right[close]) if a // 3 != b // 3}
    # Pairs inside an element's largest part are of one part, so none of these may be missing.
    assert close and close <= found


def test_signatures_estimate_similarity():
    rng = random.Random(8)
    left = [sentence(rng, 150) for _ in range(80)]
    right = [" ".join(w if rng.random() > 0.03 else "other" for w in t.split()) for t in left]

    def signed(rows):
        shingles, owner, *_ = near_duplicates._shingles(pa.array(rows))
        return near_duplicates.signatures(shingles, owner, len(rows))

    exact = near_duplicates.similarity(pa.array(left), pa.array(right))
    assert abs((signed(left) == signed(right)).mean() - exact.mean()) < 0.03


def test_quality_model_learns_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 60).upper() + "!!" if i % 3 == 0 else sentence(rng, 60), int(i % 3 > 0))
            for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality_model.train(frame.where("doc_id < 200"))
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(frame, weights).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(label) for i, _, label in rows[200:]]) > 0.95
    kept = quality_model.keep_good(frame, weights, 0.5)
    assert kept.columns == frame.columns and kept.count() == sum(s >= 0.5 for s in scores.values())


def test_quality_rules_count_exactly(docs, texts):
    for row in quality_rules.judge(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = Counter(runs)
        repeated = {j for i, run in enumerate(runs) if twice[run] > 1 for j in range(i, i + 3)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_byte_scores_are_probabilities():
    text = np.frombuffer(b"abracadabra abraham bracket", np.uint8)
    strings, _ = language_model._strings(text, np.array([0, len(text)]))
    pairs = np.bincount((strings & np.uint64(0xFFFF)).astype(int), minlength=65536).reshape(256, 256)
    for context in (b"?abra", b"zzzra", b"xxabr"):
        start = int.from_bytes(context, "big") << 8
        every = np.array([start + b for b in range(256) if b != 0xFE], np.uint64)
        here = strings[(strings >> np.uint64(8) & np.uint64(0xFFFF)) == (start >> 8 & 0xFFFF)]
        known, counts = np.unique(here, return_counts=True)
        asked = np.union1d(known, every)
        n = np.zeros(len(asked))
        n[np.searchsorted(asked, known)] = counts
        scores = language_model.byte_scores(asked, n, pairs)
        assert np.isclose((10 ** scores[np.isin(asked, every)]).sum(), 1)


@pytest.mark.parametrize("block_bytes", [16 << 20, 5000])
def test_language_model_counts_words(docs, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)} | dict.fromkeys("\t\n\v\f\r", " "))
    tokens = [[w for w in (t or "").translate(low).split(" ") if w] + [None] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 7 != 2 for w in words)
    total = sum(counts.values())
    for row in language_model.score(docs, docs["doc_id"] % 7 != 2).collect():
        words = tokens[row["doc_id"]]
        expected = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row["n_tokens"], row["train_tokens"]) == (len(words), total)
        assert row["n_known"] == sum(counts[w] > 0 for w in words) and np.isclose(row["base_score"], expected)


def test_language_model_scores_a_block_in_little_memory():
    texts = ["the river runs over the green hill " * 30] * 8000
    strings, _ = language_model._strings(*buffer_of(pa.array(texts[:1])))
    words, _ = language_model._words(*buffer_of(pa.array(texts[:1])))
    items = np.unique(np.concatenate([strings, words])).view(np.int64)
    block = pa.table({"id": np.arange(len(texts)), "learn": [True] * len(texts), "text": texts})
    tracemalloc.start()
    scored = language_model._score(None, block, pa.table({"item": items, "value": np.ones(len(items))}))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored.column("score").to_pylist() == [len(texts[0]) + 1] * len(texts)
    assert peak < 100 << 20


def test_language_model_counts_pairs_in_little_memory():
    texts = ["the river runs over the green hill " * 30] * 8000
    batch = pa.record_batch({"learn": [True] * len(texts), "text": texts})
    tracemalloc.start()
    found = next(language_model._count_pairs(iter([batch]))).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    size = len(texts) * len(texts[0])
    assert {row["pair"]: row["n"] for row in found}[-1] == size
    assert sum(row["n"] for row in found) == 2 * size + len(texts)
    assert peak < 30 << 20


def test_language_model_on_odd_rows(docs, texts):
    rows = language_model.score(docs, docs["doc_id"] % 7 != 2).collect()
    assert len(rows) == len(texts) and all(np.isfinite(r["score"]) and r["score"] < 0 for r in rows)


def test_top_scores_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(0, 0.2, 6).round(1).tolist() for i in range(120)}
    vectors |= {i: vectors[1] for i in range(20, 60)}
    rows = [*vectors.items(), (900, None), (901, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors.items()}
    found = top_scores.top_k(frame.where("vec_id % 10 = 0"), frame, 5).collect()
    expected = []
    for i in range(0, 120, 10):
        best = sorted((-int(whole[i] @ whole[j]), j) for j in whole if j != i)[:5]
        expected += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_top_scores_with_large_components(spark):
    """Made-up vectors whose scores need more than 53 bits, and one whose scores need more than 64."""
    rng = np.random.default_rng(5)
    vectors = {i: (rng.normal(0, 1e7 if i % 3 else 1, 4)).tolist() for i in range(60)} | {60: [1e30, -1e30, 0.0, 1.0]}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    top = (1 << 63) - 1
    whole = {i: [max(-top, min(top, int(np.floor(x * 256)))) for x in v] for i, v in vectors.items()}
    expected = []
    for i in range(0, 61, 10):
        scores = {j: max(-top, min(top, sum(a * b for a, b in zip(whole[i], whole[j])))) for j in whole if j != i}
        expected += [(i, k + 1, j, scores[j]) for k, j in enumerate(sorted(scores, key=lambda j: (-scores[j], j))[:5])]
    assert sorted(map(tuple, top_scores.top_k(frame.where("vec_id % 10 = 0"), frame, 5).collect())) == expected


def test_archives_give_pages_back(spark, scratch):
    page = "<p>" + "é" * 800
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "u", None), (4, "u", "short"), (5, "u", "short"),
            (6, "u", page + "x"), (None, "u", page)] + [(i, f"u{i}", f"page {i}" * 300) for i in range(10, 40)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write(frame, f"{scratch}/archive", file_bytes=2000)
    assert manifest.count() > 3
    assert warc.read(spark, f"{scratch}/archive").rdd.getNumPartitions() == manifest.count()
    found = {r["page_id"]: r for r in warc.read(spark, f"{scratch}/archive").collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        data = (html or "").encode()
        assert found[i]["payload_digest"] == hashlib.sha1(data).hexdigest()
        assert found[i]["payload_bytes"] == len(data)
        assert found[i]["refers_to"] == (2 if i in (1, None) else None)
        assert found[i]["payload"] == (None if i in (1, None) else data)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    tokenizer = tokenizing.default_tokenizer()
    for result in (near_duplicates.group(empty), repeated_spans.remove(empty), quality_rules.judge(empty),
                   packing.pack(empty, tokenizer), language_model.score(empty, empty["doc_id"] > 0),
                   token_counts.context_limits(token_counts.length_histogram(empty, tokenizer))):
        assert result.count() == 0
    assert quality_model.train(empty.selectExpr("*", "1 AS label")).any() == np.False_
