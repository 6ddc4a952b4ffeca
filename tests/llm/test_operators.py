"""Each corpus operator against a plain version, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from carteira.llm import (
    bpe, exact_dedup, graph, language, line_dedup, near_dedup, packing, quality_rules, repeats, resampling, suffixes, toxicity,
)
from carteira.llm import text as tx
from carteira.llm.queries import tokenizer_spec

SCHEMA = "doc_id long, text string, lang string, source string, kept string, place int, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng, count):
    return " ".join("".join(rng.choices("aeiourstnl", k=rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Ids and texts: copies, near copies, shared passages, a periodic, a long, blank, null and repeated rows."""
    rng = random.Random(3)
    plain = [words(rng, rng.randint(30, 200)) for _ in range(12)]
    passage = words(rng, 120)
    edited = plain[0].split()
    edited[5] = "changed"
    rows = list(enumerate(plain)) + [
        (20, plain[1]), (21, plain[1].replace(" ", "\n\t")), (22, " ".join(edited)), (23, "start " + passage + " end"),
        (24, "other\n" + passage + " finish"), (25, "tick tock " * 300), (26, words(rng, 20_000)), (27, ""), (28, None), (29, " \n "),
        (30, "short"), (31, "Über Straße ½ \U0001f600 don't <|endoftext|> ΣΑΣ"), (32, "!!! " * 30), (5, plain[5]), (None, "no id here"),
    ]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "en", "s", "x", 1, "y") for i, t in texts], SCHEMA).repartition(3).cache()


def by_text(texts):
    return Counter((i, t or "") for i, t in texts)


def test_encoding_equals_the_library(docs, texts):
    library = bpe.Tokenizer.from_str(tokenizer_spec())
    got = Counter((r[0], tuple(r[1]), r[2]) for r in bpe.encode_documents(docs, tokenizer_spec()).collect())
    expected = Counter()
    for i, t in texts:
        ids = library.encode(t or "", add_special_tokens=False).ids
        expected[i, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    assert got == expected


def test_packing_keeps_every_token_once(docs, texts):
    library = bpe.Tokenizer.from_str(tokenizer_spec())
    rows = packing.pack_documents(docs.where("doc_id != 5"), tokenizer_spec(), capacity=512).collect()
    for i, t in texts:
        if i not in (5, None):
            pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
            ids = np.concatenate([np.frombuffer(r["tokens"], "<u4") for r in pieces]).tolist()
            assert ids == [*library.encode(t or "", add_special_tokens=False).ids, 2]
    sequences = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences[r["sequence_id"]]
        sequences[r["sequence_id"]] += r["length"]
    assert all(n <= 512 and n & (n - 1) == 0 for n in sequences.values())


def test_exact_copies(docs, texts):
    flat = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in texts]
    rows = exact_dedup.mark_copies(docs).collect()
    groups = {t: [i for i, u in flat if u == t] for _, t in flat}
    expected = Counter((i, min((x for x in groups[t] if x is not None), default=None), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in flat)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == expected
    assert sum(r["kept"] for r in rows) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_copies(docs, texts):
    sets = {}
    for i, t in texts:
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a is not None and b is not None and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    for r in near_dedup.near_duplicates(docs).collect():
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]]), r["doc_id"]


def test_near_copies_among_fewer_words_than_a_run(spark):
    for text in ("one", "one two", "one two three"):
        got = near_dedup.near_duplicates(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
        assert [tuple(r) for r in got] == [(1, 1, 1, True)]


def test_near_copies_by_longer_runs_of_words(spark):
    plain = [f"w{i}" for i in range(80)]
    # Two changed words leave 69 of 85 runs of four words, but 66 of 86 runs of five.
    edited = [f"x{i}" if i in (20, 50) else w for i, w in enumerate(plain)]
    docs = spark.createDataFrame([(1, " ".join(plain)), (2, " ".join(edited))], "doc_id long, text string")
    assert near_dedup.near_duplicates(docs).where("kept").count() == 1
    assert corpus_pipeline.drop_near_copies(spark, docs, "").count() == 2


def test_repeated_strings(docs, texts, monkeypatch):
    seen = Counter()
    for _, t in texts:
        data = (t or "").encode()
        seen.update(data[k : k + 400] for k in range(len(data) - 399))
    rows = {(r["doc_id"], r["n_bytes"]): r for r in repeats.find_repeats(docs).collect()}
    for i, t in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 399):
            if seen[data[k : k + 400]] > 1:
                gone[k : k + 400] = True
        row = rows[i, len(data)]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]])))
        assert row["bounds"] == edges.tolist() and bytes(row["kept"]) == bytes(np.frombuffer(data, np.uint8)[~gone])
    # The same when every shared key counts as crowded and is dealt out again.
    monkeypatch.setattr(repeats, "MOST_RUNS", 0)
    again = {(r["doc_id"], r["n_bytes"]): r for r in repeats.find_repeats(docs).collect()}
    assert again == rows
    whole = repeats.drop_repeats(docs)
    assert whole.columns == docs.columns and whole.count() == len(texts)


def test_repeated_stretches_of_one_byte(spark, monkeypatch):
    # Two stretches of different length, and one that only repeats itself.
    rows = [(1, "a" + "-" * 450 + "b"), (2, "c" + "-" * 600 + "d"), (3, "e" + "_" * 500 + "f"), (4, "g" + "=" * 400 + "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for most in (repeats.MOST_RUNS, 0):
        monkeypatch.setattr(repeats, "MOST_RUNS", most)
        got = {r["doc_id"]: r["bounds"] for r in repeats.find_repeats(docs).collect()}
        assert got == {1: [1, 451], 2: [1, 601], 3: [1, 501], 4: []}


def test_repeated_passages_by_words(spark):
    rng = random.Random(9)
    shared, short, wide = words(rng, 51), words(rng, 50), "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(140))
    rows = [(1, f"one {shared} two"), (2, "three " + shared.replace(" ", "\n") + " four"), (3, f"five {short} six"), (4, f"seven {short} eight"),
            (5, f"a{wide}b"), (6, f"cd{wide}e"), (7, ""), (8, None)]
    assert len(shared) < 400
    got = dict(corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect())
    assert got == dict(rows) | {1: "one  two", 2: "three  four", 5: "ab", 6: "cde"}


def test_suffix_order():
    for data in (b"banana", b"aaaa", b"mississippi", bytes(random.Random(1).choices(b"ab", k=300))):
        order = suffixes.two_stage_sort(np.frombuffer(data, np.uint8), 400)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_quality_counts(docs, texts):
    expected = Counter()
    for i, t in texts:
        w, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        covered = {k + d for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for d in range(5)}
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        expected[i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered), failed] += 1
    rows = quality_rules.judge_quality(docs).collect()
    assert Counter(tuple(r)[:-1] for r in rows) == expected
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\ny"), (3, "a\nb"), (4, None), (5, "p\nq\nr\np\nq\nr"), (6, "")]
    got = {r["doc_id"]: (r["n_removed"], r["text"]) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (0, "a\nb\nc\nd"), 2: (3, "x\n\ny"), 3: (0, "a\nb"), 4: (0, None), 5: (3, "p\nq\nr"), 6: (0, "")}


@pytest.mark.parametrize("kind", ["long", "string"])
def test_repeated_lines_equal_a_plain_version(spark, kind):
    rng = random.Random(5)
    passages = [[words(rng, 3) for _ in range(rng.randint(2, 6))] for _ in range(4)] + [["same"] * 5]
    rows = []
    for i in range(40):
        lines = [line for _ in range(rng.randint(0, 4)) for line in rng.choice(passages) + [rng.choice(["", " ", words(rng, 2)])]]
        rows.append((i, "\n".join(lines)))
    rows += [(50, None), (51, ""), (52, "\n".join(words(rng, 1) for _ in range(20_000))), (None, rows[3][1])]
    rows = [(i if i is None or kind == "long" else f"{i:03}", t) for i, t in rows]

    windows = {}
    ordered = sorted(range(len(rows)), key=lambda r: (rows[r][0] is not None, rows[r][0]))
    split = [(rows[r][1] or "").split("\n") for r in range(len(rows))]
    inked = [[n for n, line in enumerate(lines) if line.strip()] for lines in split]
    for r in ordered:
        for place in range(len(inked[r]) - 2):
            own = inked[r][place : place + 3]
            windows.setdefault(tuple(split[r][n] for n in own), []).append((r, own))
    stay, go = {(r, n) for found in windows.values() if len(found) > 1 for r, own in found[:1] for n in own}, set()
    for found in windows.values():
        go |= {(r, n) for r, own in found[1:] for n in own}
    expected = {
        i: None if t is None else "\n".join(line for n, line in enumerate(split[r]) if (r, n) not in go - stay) for r, (i, t) in enumerate(rows)
    }
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, f"doc_id {kind}, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected
    assert all(r["n_removed"] == r["n_lines"] - (len(r["text"].split("\n")) if r["text"] else 0) for r in got if r["text"])


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    # Invented insults stand for real ones.
    rows = [(i, words(rng, 60) + (" you blorgface " if i % 3 == 0 else " ") + words(rng, 20), int(i % 3 == 0)) for i in range(600)]
    model = toxicity.fit([t for i, t, _ in rows if i < 400], np.array([x == 1 for i, _, x in rows if i < 400]))
    held = spark.createDataFrame([*rows[400:], (1000, None, 0), (1001, "", 0)], "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(held, model).collect()}
    assert all((scores[i] >= 0.7) == (x == 1) for i, _, x in rows[400:]) and max(scores[1000], scores[1001]) < 0.5
    assert toxicity.drop_toxic(held, model, 0.7).count() == sum(1 for _, _, x in rows[400:] if not x) + 2
    assert toxicity.score_toxicity(held, toxicity.fit([], np.zeros(0, bool))).count() == 202


def test_toxicity_in_a_language_with_few_toxic_texts(spark):
    rng = random.Random(8)
    # Invented insults stand for real ones; the second language has 6 of 406 toxic texts.
    insults = ["blorgface"] * 400 + ["zumpelkopf"] * 6 + [""] * 1600
    texts = [f"{words(rng, 40)} {insult} {words(rng, 20)}" for insult in insults]
    model = toxicity.fit(texts, np.array([bool(x) for x in insults]))
    held = [(i, f"{words(rng, 40)} {x} {words(rng, 20)}") for i, x in enumerate(["blorgface", "zumpelkopf", ""])]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(spark.createDataFrame(held, "doc_id long, text string"), model).collect()}
    assert min(scores[0], scores[1]) >= 0.7 > scores[2]


def test_label_model_weighs_accuracy_and_repetition():
    rng = np.random.default_rng(3)
    toxic = np.arange(4000) % 10 == 0

    def voter(in_toxic, in_clean):
        return rng.random(4000) < np.where(toxic, in_toxic, in_clean)

    twin = voter(0.5, 0.01)
    votes = np.stack([twin, twin, voter(0.5, 0.01), voter(0.5, 0.4), voter(0.02, 0.5)], axis=1)
    known = np.stack([(votes[toxic].sum(axis=0) + 0.3) / (toxic.sum() + 0.6), (votes[~toxic].sum(axis=0) + 0.3) / ((~toxic).sum() + 0.6)])
    posterior = toxicity.label_model(votes, known, 0.1)

    def of(*speaking):
        return posterior[(votes == np.isin(np.arange(5), speaking)).all(axis=1)].mean()

    assert of() < of(3) < 0.5  # a poor voter alone makes no text toxic
    assert of(0, 1) < 0.9 < of(0, 1, 2)  # twins count once, two that agree by themselves count twice
    assert of(2, 4) < of(2)  # a voter for clean texts speaks against the others


def test_labels_beside_a_column_of_their_name(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(i, "vile words" if i % 2 else "kind words", 7) for i in range(20)] + [(99, "x" * 70_000, 7)], "doc_id long, text string, toxic int")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as toxic")
    found, toxic = toxicity.sample_labelled(docs, labels, "doc_id", "text")
    assert sorted(zip(found, toxic.tolist())) == [("kind words", False)] * 10 + [("vile words", True)] * 10


def test_training_windows_come_from_whole_texts(spark):
    docs = spark.createDataFrame([(i, "a" * 5000 + "b" * 5000, "en") for i in range(30)], "doc_id long, text string, lang string")
    windows, _ = language.sample_labelled(docs, "doc_id", "text", "lang")
    assert len(windows) > 60 and all(len(w) == language.WINDOW for w in windows)
    assert 0.3 < sum("b" in w for w in windows) / len(windows) < 0.7


def test_language_on_held_out_texts(spark):
    rng = random.Random(6)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text("abcdeé" if i % 2 else "uvwxyz"), "one" if i % 2 else "two") for i in range(300)]
    net = language.train([t for i, t, _ in rows if i < 200], [x for i, _, x in rows if i < 200])
    held = spark.createDataFrame([*rows[200:], (1000, None, None), (1001, "12 !", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(held, net).collect()}
    assert sum(got[i] == x for i, _, x in rows[200:]) >= 98 and got[1000] == got[1001] == "und"


def test_resampling_prefers_the_wanted_kind(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, 80) if i % 2 else "zzz qqq " * 40) for i in range(400)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(docs, docs.where("doc_id % 4 = 1").select("doc_id"), share=0.5).collect()
    chosen = [r["doc_id"] for r in got if r["chosen"]]
    assert len(got) == 402 and len(chosen) == 201 and sum(i % 2 for i in chosen) > 190


def test_near_copies_in_groups_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 4)
    rng = random.Random(11)
    rows = []
    for family in range(4):
        text = [f"f{family}w{i}" for i in range(120)]
        for _ in range(30):  # versions drift apart: neighbours are near copies, the first and the last are not
            if rng.random() < 0.7:
                text = list(text)
                for _ in range(rng.choice([1, 2, 6])):
                    text[rng.randrange(120)] = f"x{rng.random()}"
            rows.append((len(rows), " ".join(text)))
    sets = [{tuple(w[k : k + 4]) for k in range(117)} for w in (t.split() for _, t in rows)]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(set(group)) > 4
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))


def test_only_parts_that_may_meet_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 10)
    rows = [("r", f"n{i}".encode(), b"large" if i < 1000 else b"small", 1) for i in range(1005)]
    dealt = near_dedup._dealt_in_pairs(spark.createDataFrame(rows, "root string, node binary, part binary, size long"))
    # One block of others: each of the large part goes there once, and the others to each of its 100 blocks and to themselves.
    assert dealt.count() == 1000 + 5 * 101


def test_candidates_meet_their_bands_before_these_are_unfolded(spark):
    sets = spark.createDataFrame([(b"a", [1, 2, 3]), (b"b", [3, 4, 5])], "node binary, bands array<long>")
    candidates = spark.createDataFrame([(b"a", b"p", 7)], "node binary, part binary, size long")
    banded = near_dedup._with_bands(candidates, sets)
    assert sorted(map(tuple, banded.collect())) == [(b"a", b"p", band) for band in (1, 2, 3)]
    plan = banded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join Inner")


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 120)}


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (
        bpe.encode_documents(none, tokenizer_spec()), packing.pack_documents(none, tokenizer_spec()), exact_dedup.mark_copies(none),
        near_dedup.near_duplicates(none), repeats.find_repeats(none), quality_rules.judge_quality(none), line_dedup.drop_repeated_lines(none),
        resampling.resample(none, none.select("doc_id")),
    ):
        assert result.count() == 0


def test_hashes_do_not_depend_on_place():
    data, offsets = tx.flat(pa.array(["one two", "two  one", None, "x" * 3 + " two"]))
    hashes, rows = tx.word_hashes(data, offsets)
    assert rows.tolist() == [0, 2, 4, 4, 6] and hashes[0] == hashes[3] and hashes[1] == hashes[2] == hashes[5]


def test_runs_are_handed_on_in_small_parts(monkeypatch):
    monkeypatch.setattr(tx, "CHUNK_BYTES", 1 << 14)
    data = [random.Random(i).randbytes(1000) for i in range(300)]
    batch = pa.record_batch([range(300), range(300), pa.array([0] * 300, pa.int32()), data], ["id", "code", "base", "data"])
    for anchor, with_bytes in ((300, True), (370, True), (400, False)):
        parts = list(repeats._cut_runs(iter([batch]), 400, anchor, with_bytes))
        assert sum(p.column("starts").to_numpy().sum() for p in parts) == 300 * 601
        # A run of few starts holds hundreds of bytes; where single starts are told apart by hashes, none are needed.
        assert max(p.nbytes for p in parts) < 100 * tx.CHUNK_BYTES
        assert ("data" in parts[0].schema.names) == with_bytes


def test_forgetting_words_changes_no_ids(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 40)
    monkeypatch.setattr(bpe, "KEPT_PIECES", 15)
    own, library, rng = bpe.Encoder(tokenizer_spec()), bpe.Tokenizer.from_str(tokenizer_spec()), random.Random(8)
    for _ in range(12):
        text = words(rng, 30) + " <|endoftext|> the of and"
        ids, _ = own.encode(*tx.flat(pa.array([text])))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(own.known) < 40 + 80


def test_weights_are_the_plain_ratio_of_both_models(spark, docs, texts):
    good = [0, 1, 2, 26, 999]
    got = resampling.resample(docs, spark.createDataFrame([(i,) for i in good], "doc_id long"), share=0.5).collect()

    def buckets(text):
        hashes = [int(tx.word_hashes(*tx.flat(pa.array([w])), tx.LOWER)[0][0]) for w in WORD.findall(text or "")]
        pairs = [int(tx.mix(np.array([(3 * a + b) % 2**64], np.uint64))[0]) for a, b in zip(hashes, hashes[1:])]
        return [h >> 50 for h in hashes + pairs]

    held = [(i, buckets(t)) for i, t in texts]
    everything, wanted = Counter(b for _, own in held for b in own), Counter(b for i, own in held if i in good for b in own)

    def chance(counts, bucket):
        return np.log((counts[bucket] + 1) / (counts.total() + resampling.BUCKETS))

    expected = sorted((str(i), float(sum(chance(wanted, b) - chance(everything, b) for b in own))) for i, own in held)
    weights = sorted((str(r["doc_id"]), r["log_weight"]) for r in got)
    assert [i for i, _ in weights] == [i for i, _ in expected]
    assert [w for _, w in weights] == pytest.approx([w for _, w in expected], abs=1e-4)
    assert sum(r["chosen"] for r in got) == round(len(texts) / 2)
