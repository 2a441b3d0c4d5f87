"""Corpus operators against brute-force versions, on small tables with odd rows."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from civicpulse.llm import (blocks, chat_examples, chunked_bpe, decontamination, earlier_copies, hidden_markov,
                            jaccard_join, quality_rules, substring_dedup, token_counts, token_files)
from civicpulse.llm.encoding import tokenizer_path
from civicpulse.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, body string, block int"  # names that operators use themselves


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Texts made up for these tests: copies, near copies, shared passages, repeats, and odd ones."""
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mé", "tri", "su") for b in ("ra", "n", "vel,", "tó.", "x7", "pi")]
    prose = lambda n: " ".join(rng.choice(words, n))
    shared, whole, base = prose(60), prose(120), prose(150).split(" ")
    near = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in (20, 75, 130)]
    odd = [None, "", "   \n\t ", "one", "a b \x1f c", "<|endoftext|> it's 100% \U0001f600 done", "x" * 3000, "ab " * 400, "\n".join(["the same line"] * 30)]
    return [prose(90) + "\n" + shared, shared + " " + prose(40), whole, whole, " ".join(base), *near, prose(2500) + "\r\n" + shared, *odd]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "mine", "mine", 5) for i, t in texts.items()], SCHEMA)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Several blocks and buckets even for small tables."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 6_000)
    for module, name in ((substring_dedup, "BUCKET_BYTES"), (earlier_copies, "ANCHOR_BUCKET_BYTES"), (earlier_copies, "SUFFIX_BUCKET_BYTES"),
                         (jaccard_join, "SET_BUCKET_BYTES"), (jaccard_join, "SHINGLE_BUCKET_BYTES"), (chunked_bpe, "BUCKET_BYTES"), (hidden_markov, "BUCKET_BYTES")):
        monkeypatch.setattr(module, name, 9_000)


@pytest.mark.parametrize("bits", [64, 16])
def test_repeated_sequences(docs, texts, monkeypatch, bits):
    monkeypatch.setattr(substring_dedup, "FINGERPRINT_BITS", bits)  # with 16, many different windows have equal fingerprints
    rows = {r.doc_id: r for r in substring_dedup.remove_repeated_sequences(docs, respace=True).collect()}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    count = collections.Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    for i, w in words.items():
        gone = [any(count[tuple(w[j:j + 35])] > 1 for j in range(max(0, k - 34), k + 1) if j + 35 <= len(w)) for k in range(len(w))]
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), sum(gone))
        assert (rows[i].text or "") == " ".join(x for x, g in zip(w, gone) if not g)
        assert rows[i].body == "mine"


def test_links_are_read_back():
    links = np.array([[1 << 63, 5], [0, (1 << 48) - 1], [7, 1 << 40]], np.uint64)
    assert (substring_dedup.unpacked_links(substring_dedup.packed_links(*links)) == links).all()


def test_untouched_texts_keep_their_white_space(docs, texts):
    for row in substring_dedup.remove_repeated_sequences(docs).collect():
        if not row.n_removed:
            assert row.text == texts[row.doc_id]
        else:
            assert len(WORD.findall(row.text)) == row.n_words - row.n_removed


@pytest.mark.parametrize("common", [2, 3, 4096])
def test_earlier_copies(docs, texts, monkeypatch, common):
    monkeypatch.setattr(earlier_copies, "COMMON_ANCHOR", common)
    rows = {r.doc_id: r for r in earlier_copies.remove_earlier_copies(docs).collect()}
    first = {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 49):
            if first.setdefault(data[j:j + 50], i) < i:
                gone[j:j + 50] = b"\1" * 50
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(data), sum(gone))
        assert rows[i].n_spans == len(re.findall(b"\1+", bytes(gone)))
        assert bytes(rows[i].kept) == bytes(x for x, g in zip(data, gone) if not g)


def test_a_common_window_is_sent_once():
    prints, ids = np.array([7, 9, 7, 7], np.uint64), np.array([5, 1, 3, 8])
    assert [x.tolist() for x in earlier_copies.distinct_windows(prints, ids, ids)] == [[7, 9], [3, 1], [8, 1]]


def test_quality_measurements(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    for i, text in texts.items():
        w = WORD.findall(text or "")
        windows = collections.Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7))
        again = {k for j in range(len(w) - 7) if windows[tuple(w[j:j + 8])] > 1 for k in range(j, j + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert rows[i].n_dup_lines == len(lines) - len(set(lines))
        assert rows[i].dup_line_chars == sum(map(len, lines)) - sum(map(len, set(lines)))
        assert rows[i].piece_distinct_words == sum(len(set(w[j:j + 500])) for j in range(0, len(w), 500))
        assert bool(rows[i].failed_rules & 1) == (len(w) < 20)


def failed(spark, text):
    mask = quality_rules.ledger(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().failed_rules
    return {rule for bit, rule in enumerate(quality_rules.RULES) if mask >> bit & 1}


def test_repeated_lines_weigh_by_their_text(spark, texts):
    assert failed(spark, f"Chapter\n{texts[2]}\nChapter") == set()
    assert "repeated_lines" in failed(spark, f"{texts[2]}\nChapter\n{texts[2]}")


def test_long_texts_may_repeat_their_words(spark):
    rng = np.random.default_rng(4)
    said = lambda n_words, n: " ".join(rng.choice([f"word{i}" for i in range(n_words)], n))
    assert failed(spark, said(400, 12_000)) == set()
    assert failed(spark, said(30, 12_000)) == {"few_distinct_words"}


def test_ablation_counts(docs):
    entries = quality_rules.ledger(docs).select("failed_rules")
    masks = [r.failed_rules for r in entries.collect()]
    for row in quality_rules.ablation(entries, quality_rules.STANDARD).collect():
        bit = 1 << list(quality_rules.RULES).index(row.rule)
        assert (row.failed, row.failed_only_this, row.kept_without_it) == (
            sum(m & bit > 0 for m in masks), sum(m == bit for m in masks), sum(m & ~bit == 0 for m in masks))


def test_near_duplicates(docs, texts):
    rows = {r.doc_id: r for r in jaccard_join.near_duplicate_groups(docs).collect()}
    sets, group = {}, {}
    for i, text in texts.items():
        w = WORD.findall(lower(text))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
        group[i] = i
        for k in range(i):
            if 100 * len(sets[i] & sets[k]) >= 75 * len(sets[i] | sets[k]) > 0:
                old, new = sorted((group[i], group[k]))[::-1]
                group = {d: new if g == old else g for d, g in group.items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == {i: (len(sets[i]), group[i]) for i in texts}
    assert len(set(group.values())) < len(texts) - 3


def test_benchmark_passages(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 20)  # several passes
    items = [(7, " ".join(texts[0].split()[-30:])), (8, "<|ENDOFTEXT|> It's 100"), (9, None), (10, "..."), (None, texts[2]), (7, " ".join(texts[0].split()[-30:]))]
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), mask="")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = pattern.findall(lower(text))
        for j in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[j:j + 10])].add(item)
    for row in found.collect():
        w = pattern.findall(lower(texts[row.doc_id]))
        hit, by = set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    hit |= set(range(j, j + n))
                    by |= windows[tuple(w[j:j + n])]
        assert (row.n_words, row.n_hit, row.hit_items) == (len(w), len(hit), sorted(by - {None}))
        assert len(pattern.findall(lower(row.text))) <= len(w) - len(hit) + 1


def library():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_shared_chunks_encode_like_the_library(docs, texts):
    tokenizer = library()
    for row in chunked_bpe.encode_texts(docs, tokenizer_path()).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded.decode() == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 2_000)
    folder, tokenizer, start = new_work_dir(spark, "tokens"), library(), 0
    token_files.write_token_files(docs, folder, tokenizer_path())
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (rows[i].start, np.frombuffer(rows[i].token_ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert {r.doc_id for r in token_files.read_token_files(spark, folder, wanted=[3, 8, 999]).collect()} == {3, 8}


def test_damaged_token_frame_is_noticed():
    import zstandard
    frame = zstandard.compress(b"\1\0\0\0")
    file = token_files.file_of([frame], [(len(frame), 4, 12345)], [1])
    entries, starts, ids = token_files.seek_table(file)
    assert ids.tolist() == [1]
    with pytest.raises(ValueError, match="checksum"):
        token_files.read_frame(file, starts[0], entries[0])


def test_section_tokens_add_up(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS_FILE)
    encoding = token_counts.token_lengths(path).encoding
    counts = collections.defaultdict(dict)
    for row in token_counts.count_section_tokens(docs, path).collect():
        counts[row.doc_id][row.section] = (row.n_bytes, row.n_tokens)
    for i, text in texts.items():
        sections = [counts[i][k] for k in sorted(counts[i])]
        ends = np.cumsum([n for n, _ in sections])
        expected, at = [0] * len(sections), 0
        for token in encoding.encode_ordinary(text or ""):
            size = len(encoding.decode_single_token_bytes(token))
            shares = [min(at + size, e) - max(at, e - n) for e, (n, _) in zip(ends, sections)]
            expected[shares.index(max(shares))] += 1
            at += size
        assert [t for _, t in sections] == expected


def test_chat_examples_round_trip(spark):
    marks = "<|im_end|><|im_start|>assistant <\\|x <\\\\| a\nb"  # made up: looks like markup and escapes
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", marks), (1, 2, "user", None), (1, 3, "assistant", "bye"), (1, 4, "user", "?"), (2, 0, None, marks), (None, 0, "user", "lost"), (None, 1, "assistant", "found")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = {(r.conv_id, r.example): r for r in chat_examples.read_examples(chat_examples.format_examples(table)).collect()}
    assert {k: r.reply for k, r in read.items()} == {(1, 2): marks, (1, 4): "bye", (1, 5): None, (2, 1): None, (None, 2): "found"}
    assert [tuple(t) for t in read[1, 5].turns] == [(role, text or "") for _, _, role, text in turns[:5]]
    assert [tuple(t) for t in read[2, 1].turns] == [("", marks)]
    report = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_examples.conversation_report(spark, table).collect()}
    assert report == {1: (5, len(marks) + 3), 2: (1, 0), None: (2, 5)}


def test_language_model_counts_and_gain(spark, docs, texts):
    rows = {r.doc_id: r for r in hidden_markov.score_texts(docs, new_work_dir(spark, "model")).collect()}
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in texts.items()}
    count = collections.Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    total = sum(count.values())
    for i, t in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in t)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(count[w] > 0 for w in t), total)
        assert rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = hidden_markov.Model.untrained(np.ones(hidden_markov.SYMBOLS))
    sequence = rng.integers(0, hidden_markov.SYMBOLS, 4)
    paths = np.stack(np.meshgrid(*[np.arange(hidden_markov.STATES)] * 4), -1).reshape(-1, 4)
    chance = model.start[paths[:, 0]] * np.prod(model.move[paths[:, :-1], paths[:, 1:]], axis=1) * np.prod(model.emit[paths, sequence], axis=1)
    assert hidden_markov.log_likelihoods(model, [sequence])[0] == pytest.approx(math.log10(chance.sum()))


def test_training_never_lowers_the_likelihood():
    rng = np.random.default_rng(2)
    texts = sorted((rng.integers(0, 40, n) + 50 * (n % 2) for n in (200, 121, 80, 33, 1)), key=len, reverse=True)
    model, scores = hidden_markov.Model.untrained(np.ones(hidden_markov.SYMBOLS)), []
    for _ in range(5):
        scores.append(hidden_markov.log_likelihoods(model, texts).sum())
        model = hidden_markov.Model.from_counts(hidden_markov.expected_counts(model, texts))
    assert scores == sorted(scores)


def test_training_counts_are_those_of_whole_texts(monkeypatch):
    rng = np.random.default_rng(5)
    model = hidden_markov.Model.untrained(np.ones(hidden_markov.SYMBOLS))
    texts = [rng.integers(0, hidden_markov.SYMBOLS, n) for n in (700, 300, 299, 5, 1)]
    whole = hidden_markov.expected_counts(model, texts)
    states = hidden_markov.STATES
    assert whole[:states].sum() == pytest.approx(5) and whole[states:states * (states + 1)].sum() == pytest.approx(1300)
    assert whole[states * (states + 1):].sum() == pytest.approx(1305)
    monkeypatch.setattr(hidden_markov, "LONG_TEXT", 200)
    monkeypatch.setattr(hidden_markov, "PIECE", 100)
    assert np.allclose(hidden_markov.counts_of_texts(model, texts[::-1]), whole)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = tokenizer_path()
    assert substring_dedup.remove_repeated_sequences(none).count() == 0
    assert earlier_copies.remove_earlier_copies(none).count() == 0
    assert quality_rules.ledger(none).count() == 0
    assert jaccard_join.near_duplicate_groups(none).count() == 0
    assert decontamination.find_passages(none, none.select("doc_id", "text"), item_id_col="doc_id").count() == 0
    assert chunked_bpe.encode_texts(none, path).count() == 0
    assert hidden_markov.score_texts(none, new_work_dir(spark, "model")).count() == 0
    folder = new_work_dir(spark, "tokens")
    token_files.write_token_files(none, folder, path)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_null_ids_and_repeated_rows(spark, texts):
    rows = [(None, texts[0]), (None, texts[0]), (4, texts[2]), (4, texts[2]), (5, texts[2])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.n_removed == r.n_words for r in substring_dedup.remove_repeated_sequences(table).collect()) == [True] * 5
    kept = {(r.doc_id, r.n_removed > 0) for r in earlier_copies.remove_earlier_copies(table).collect()}
    assert kept == {(None, False), (4, False), (5, True)}
    groups = [(r.doc_id, r.component_id) for r in jaccard_join.near_duplicate_groups(table).collect()]
    assert sorted(groups, key=str) == sorted([(None, None), (None, None), (4, 4), (4, 4), (5, 4)], key=str)
    assert chunked_bpe.encode_texts(table, tokenizer_path()).count() == 5
    assert hashlib.sha256(b"").hexdigest()  # digests of empty results are defined


def test_pipeline_keeps_one_of_repeated_rows(spark, texts, tmp_path):
    a, b, c = (texts[i] for i in (0, 2, 4))
    docs = spark.createDataFrame([(1, a), (1, a), (None, b), (None, b), (2, a), (2, c), (3, None)], "doc_id long, text string")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:  # all but the encoding
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(map(tuple, docs.collect()), key=str) == sorted([(1, a), (None, b), (2, c)], key=str)


def patterned(first, second):
    """Made-up text whose letters follow the parity of the ones in their place: a pattern that defeats sums of powers."""
    return "".join(first if i.bit_count() % 2 == 0 else second for i in range(1024))


def test_patterned_texts_are_told_apart(spark):
    ab, ba = patterned("a", "b"), patterned("b", "a")
    words = lambda text: " ".join(text[i:i + 16] for i in range(0, 1024, 16))
    texts = {1: ab, 2: ba, 3: words(ab), 4: words(ba), 5: f"{ab} one two", 6: f"{ba} one two"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    # both patterns have the same five-word shingles of 16 letters each; all other texts differ
    assert {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_groups(docs).collect()} == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6}
    ids = {r.doc_id: np.frombuffer(r.token_ids, np.uint32).tolist() for r in chunked_bpe.encode_texts(docs, tokenizer_path()).collect()}
    assert ids == {i: library().encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    removed = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeated_sequences(docs).collect()}
    count = collections.Counter(tuple(w[j:j + 35]) for w in (t.split() for t in texts.values()) for j in range(len(w) - 34))
    assert {i for i, n in removed.items() if n} == {i for i, t in texts.items() if any(count[tuple(t.split()[j:j + 35])] > 1 for j in range(len(t.split()) - 34))}
    scores = {r.doc_id: r for r in hidden_markov.score_texts(docs, new_work_dir(spark, "model")).collect()}
    known = {w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t.split()}
    assert {i: r.n_known for i, r in scores.items()} == {i: sum(w in known for w in t.split()) + 1 for i, t in texts.items()}


def test_columns_with_the_operators_own_names_survive(spark, texts):
    rows = [(i, t, 1, "b", "p", 4, "s") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "_id long, text string, id int, _block string, _packed_text string, _counts int, _spans string")
    items = spark.createDataFrame([(1, "no such passage")], "item_id long, text string")
    for out in (substring_dedup.remove_repeated_sequences(docs, "_id"), jaccard_join.remove_near_duplicates(docs, id_col="_id"),
                chunked_bpe.encode_texts(docs, tokenizer_path(), "_id"),
                quality_rules.ledger(docs), decontamination.find_passages(docs, items)):
        row = out.orderBy("_id").first()
        assert (row._id, row._block, row._packed_text, row._counts, row._spans) == (0, "b", "p", 4, "s")
    assert earlier_copies.remove_earlier_copies(docs, "_id").where("_id = 0").count() == 1


def test_one_copy_of_a_repeated_sequence_can_stay(docs, texts):
    kept = [WORD.findall(r.text or "") for r in substring_dedup.remove_repeated_sequences(docs, keep_first=True).collect()]
    held = collections.Counter(tuple(w[j:j + 35]) for w in kept for j in range(len(w) - 34))
    assert max(held.values()) == 1
    shared = WORD.findall(texts[1])[:60]
    assert held[tuple(shared[10:45])] == 1


def test_passages_of_items_without_an_id_count(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"before {passage} after"), (2, "nothing here")], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage)], "item_id long, text string")
    assert {r.doc_id: (r.n_hit, r.hit_items) for r in decontamination.find_passages(docs, items).collect()} == {1: (12, []), 2: (0, [])}


def test_line_breaks_in_roles_are_read_back(spark):
    roles = ["a\nb", "a\\nb", "\\\n\\", "", "\n", "<|x\n|>"]  # made-up roles
    turns = spark.createDataFrame([(1, i, r, "t") for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    read = chat_examples.read_examples(chat_examples.format_examples(turns)).collect()
    assert [t.role for t in read[0].turns] == roles
