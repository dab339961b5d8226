"""Quality counts, benchmark passages and repeated passages against brute force."""

import re
from collections import defaultdict

import pyarrow as pa

from marketlens.llm import decontamination, host_rules, repeated_passages
from tests.llm.corpora import docs, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_counts_match_brute_force(spark):
    rows = odd_rows()
    got = {(r.doc_id, r.n_words): r for r in host_rules.apply_rules(docs(spark, rows)).collect()}
    assert host_rules.apply_rules(docs(spark, rows)).count() == len(rows)
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        places = defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i : i + 5])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        row = got[doc_id, len(words)]
        assert (row.word_chars, row.n_repeat_words) == (sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_a_small_host_needs_more_evidence_than_a_large_one(spark):
    good, junk = prose(1, 50), "spam " * 50
    rows = [(i, good, "clean") for i in range(60)] + [(100 + i, junk, "dirty") for i in range(60)]
    rows += [(200, good, "dirty"), (300, junk, "new"), (301, good, "new")]
    kept = {r.doc_id: r.kept for r in host_rules.apply_rules(docs(spark, rows)).collect()}
    assert kept[0] and not kept[100]
    assert not kept[200], "the host's other documents fail"
    assert kept[301], "one failure of two says little about a host"


def test_rules_on_an_empty_table(spark):
    assert host_rules.apply_rules(docs(spark, [])).count() == 0
    assert host_rules.keep_documents(docs(spark, [])).columns == docs(spark, []).columns


def _item_words(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_benchmark_passages_match_brute_force(spark):
    rows = odd_rows()
    items = [(1, prose(2, 30).upper()), (2, "One, two: THREE!"), (3, None), (4, "..."), (5, prose(9, 20)), (5, prose(4, 14))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = _item_words(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(str(item))
    for max_words in (200_000, 60):
        found = decontamination.find_passages(docs(spark, rows), benchmark, max_words=max_words).collect()
        assert len(found) == len(rows)
        got = {(r.doc_id, r.n_words): r for r in found}
        for doc_id, text, _ in rows:
            words = _item_words(text)
            hit, names = set(), set()
            for size in {len(w) for w in windows}:
                for i in range(len(words) - size + 1):
                    if owners := windows.get(tuple(words[i : i + size])):
                        hit.update(range(i, i + size))
                        names |= owners
            row = got[doc_id, len(words)]
            assert (set(row.hits), set(row.item_ids)) == (hit, names)


def test_passages_are_cut_and_full_documents_go(spark):
    passage = prose(2, 13)
    rows = [(1, prose(1, 400) + " " + passage + " the end", "a"), (2, passage, "a"), (3, prose(3, 20), "a"), (4, None, "a")]
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = {r.doc_id: r.text for r in decontamination.remove_passages(docs(spark, rows), benchmark).collect()}
    assert left == {1: prose(1, 400) + " the end", 3: prose(3, 20), 4: None}


def test_repeats_match_brute_force(spark):
    rows = odd_rows()
    first: dict[tuple, int] = {}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), doc_id)
    for bucket_words in (500_000, 100):
        found = repeated_passages.remove_repeats(docs(spark, rows), bucket_words).collect()
        assert len(found) == len(rows)
        got = {r.doc_id: r for r in found}
        for doc_id, text, _ in rows:
            words = WORD.findall(text or "")
            gone = {i + k for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < doc_id for k in range(13)}
            row = got[doc_id]
            assert (row.n_words, row.n_removed) == (len(words), len(gone))
            assert row.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_different_passages_around_one_seed_stay(spark):
    # The 64-bit hashes of these passages agree in their upper half.
    seed = "w306769 w306770 w306771 w306772 w306773"
    texts = [f"w728 w14 w670 w30 w810 w112 w5 w147 {seed}", f"w383 w910 w58 w0 w715 w242 w443 w99 {seed}"]
    found = repeated_passages.remove_repeats(docs(spark, [(i, text, "a") for i, text in enumerate(texts)])).collect()
    assert {r.doc_id: r.kept_text for r in found} == dict(enumerate(texts))


def test_many_pieces_of_text_send_one_row_to_a_bucket():
    batches = [
        pa.RecordBatch.from_pydict({"doc_id": [i], "tag": [i], "text": [prose(i, 500)]}) for i in range(40)
    ]
    packed = pa.Table.from_batches(repeated_passages._pack(7, 1_000_000)(iter(batches)))
    assert sorted(packed["bucket"].to_pylist()) == list(range(7))
    assert sum(len(p) // 8 for p in packed["passages"].to_pylist()) == 40 * (500 - 12)
