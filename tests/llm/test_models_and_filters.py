"""Learned scores, url lists, pseudonyms, secrets and token shards."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import jobs, pseudonyms, quality_model, secret_scan, training_order, url_filter
from marketlens.sources.layers import scratch_dir
from tests.llm.corpora import docs, odd_rows, prose


def test_ranking_separates_held_out_documents(spark):
    good = [(i, prose(i, 80), "a") for i in range(200)]
    bad = [(1000 + i, "BUY!! NOW!! " * (10 + i % 30), "a") for i in range(100)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _, _ in good + bad if i % 2], "doc_id long, label int")
    rows = good + bad + [(5000 + i, t, s) for i, t, s in odd_rows()]
    scores = quality_model.score_documents(docs(spark, rows), labels).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    held_out = [r.predicted == (r.doc_id < 1000) for r in scores if r.doc_id < 5000 and r.doc_id % 2 == 0]
    assert np.mean(held_out) > 0.95


def test_all_labelled_documents_train_the_model(spark, monkeypatch):
    rows = spark.range(60_000).selectExpr("id as doc_id", "concat('text ', id) as text", "cast(id % 2 as int) as label")
    used = []
    monkeypatch.setattr(quality_model, "fit_ranking", lambda labelled: used.append(labelled.count()) or ([0.0] * len(quality_model.FEATURES), 0.0))
    quality_model.score_documents(rows.drop("label"), rows.drop("text"))
    assert used == [60_000]


def test_scores_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert quality_model.score_documents(docs(spark, odd_rows()), labels).count() == len(odd_rows())


def test_cascade_is_exact_for_the_whole_universe(spark):
    universe = spark.range(30_000).selectExpr("concat('host', id) as key")
    listed = universe.filter("crc32(cast(key as binary)) % 10 = 0")
    cascade = url_filter.FilterCascade(listed, universe)
    wrong = universe.withColumn("found", cascade.contains(universe.key)).filter("found <> (crc32(cast(key as binary)) % 10 = 0)")
    assert len(cascade.levels) > 1 and wrong.count() == 0


def test_cascade_grows_with_the_list_and_not_with_the_universe(spark):
    universe = spark.range(200_000).selectExpr("concat('host', id) as key")
    cascade = url_filter.FilterCascade(universe.filter("key in ('host7', 'host199999')"), universe)
    assert sum(bits for bits, *_ in cascade.levels) <= 64 * len(cascade.levels)
    assert {r.key for r in universe.filter(cascade.contains(universe.key)).collect()} == {"host7", "host199999"}


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block")], "host string, path string, verdict string")
    urls = {
        "http://A.net/en/1": ("a.net/en/", "allow"),
        "http://www.a.net/en/x?y": ("a.net/en/x", "block"),
        "http://b.net/": ("net/", "block"),
        "http://b.net": (None, "allow"),
        "http://planet/en/": (None, "allow"),
        "http://m.bad.org/#a": (None, "block"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = spark.createDataFrame([("bad.org",)], "host string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, blocked).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())


def test_pseudonyms_keep_format_and_links(spark):
    # Invented personal data: a test card number, reserved addresses and 555 numbers.
    card, other = "4111 1111 1111 1111", "4111 1111 1111 1112"
    text = f"pay {card}, not {other}; call +1 (678) 555-0172 or write to a.b@example.com from 192.0.2.7 on 2021-03-04."
    rows = [(1, text, "a"), (2, f"{card}\n", "a"), (3, None, "a"), (4, "", "a"), (5, "nothing here", "a")]
    out = {r.doc_id: r for r in pseudonyms.replace_personal_data(docs(spark, rows), "key").collect()}
    assert out[1].n_replaced == 5 and other in out[1].text and out[1].text.endswith(".")
    for value in (card, "555-0172", "a.b@", "192.0.2.7", "2021-03-04"):
        assert value not in out[1].text
    new = out[2].text.strip()
    assert new in out[1].text and [len(x) for x in new.split()] == [4] * 4
    digits = [int(c) for c in reversed(new.replace(" ", ""))]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert (out[3].text, out[4].text, out[5].text) == (None, "", "nothing here")


def test_personal_data_beside_other_digits_and_in_other_formats(spark):
    # Invented personal data: test card numbers and 555 numbers.
    card, amex = "4111 1111 1111 1111", "3782 822463 10005"
    around = ["{} 12/26", "{} 123", "12 {}", "{} " + amex, "2021-03-04 {} 678-555-0172", "no 7 {}-1"]
    single = ["678-555-0172", "(678) 555-0172", "0171 5550172", "12 678-555-0172", "04.03.2021", "3/4/2021", "25/03/2021", "March 4, 2021", "4 Mar 2021"]
    rows = [(i, text.format(card), "a") for i, text in enumerate([*around, "{}"])] + [(100 + i, text, "a") for i, text in enumerate(single)]
    rows += [(200, "31.02.2021, 1234 5678 and 3.14159265358979", "a")]
    out = {r.doc_id: r for r in pseudonyms.replace_personal_data(docs(spark, rows), "key").collect()}
    new = out[len(around)].text
    for i, text in enumerate(around):
        assert card not in out[i].text and new in out[i].text, text
    assert out[0].text == f"{new} 12/26" and amex not in out[3].text
    assert [out[i].n_replaced for i in range(5)] == [1, 1, 1, 2, 3]
    assert "2021-03-04" not in out[4].text and "678-555-0172" not in out[4].text
    for i, text in enumerate(single):
        changed = out[100 + i]
        assert changed.n_replaced == 1 and changed.text != text, text
    assert out[103].text == "12 " + out[100].text
    assert out[200].text == rows[-1][1]


def test_rows_of_numbers_stay(spark):
    rng = random.Random(7)
    # Random numbers, and a test card number among few and among many others.
    numbers = [" ".join(str(rng.randint(low, 9999)) for _ in range(1000)) for low in (0, 1000)]
    table = " ".join(str(rng.randint(0, 9999)) for _ in range(200_000))
    card = "4111 1111 1111 1111"
    rows = [(0, numbers[0], "a"), (1, numbers[1], "a"), (2, table, "a"), (3, f"{card} {card} {card}", "a")]
    rows += [(4, "1234 5678 9012 3452", "a"), (5, f"17 2024 {card} 5 12/26", "a")]
    out = {r.doc_id: r for r in pseudonyms.replace_personal_data(docs(spark, rows), "key").collect()}
    assert all(out[i].text == rows[i][1] and out[i].n_replaced == 0 for i in (0, 1, 2, 4))
    assert out[3].n_replaced == 3 and out[5].n_replaced == 1 and card not in out[5].text


def test_pseudonyms_need_a_key(spark, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    with pytest.raises(ValueError, match="PSEUDONYM_KEY"):
        jobs.pseudonymise(spark, "unused")


def test_forest_keeps_secrets_and_drops_long_words(spark):
    rng = random.Random(1)
    # Made-up secrets: random digits, valid nowhere.
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = [(i, f'{prose(i, 9)} token = "{secret()}" end', "a") for i in range(60)]
    rows += [(100 + i, f"{prose(i, 9)} {'internationalisation' * (1 + i % 3)} end", "a") for i in range(60)]
    found = {r.doc_id for r in secret_scan.scan(docs(spark, rows + [(500, None, "a"), (501, "", "a")])).collect()}
    assert found == set(range(60))
    assert secret_scan.scan(docs(spark, [])).count() == 0


def test_secrets_are_proposed_with_the_name_they_are_assigned_to(spark):
    # Made-up secrets, valid nowhere.
    key = "q7Zx90LmPw31VbTr55Kd"
    texts = {
        'password = "Tr0ub4dor&3"': "Tr0ub4dor&3",
        "db_password: hunter2!": "hunter2!",
        f"API_KEY={key}": key,
        f"https://host.example/x?access_token={key}&y=1": key,
        f"aws_secret_access_key = {key}": key,
        f"auth_token={key}==": key + "==",
        f'secret: "{key}$x"': key + "$x",
    }
    found = secret_scan.find_candidates(docs(spark, [(i, text, "a") for i, text in enumerate(texts)]))
    labels = {(r.doc_id, r.secret): r.label for r in secret_scan.label_by_context(found).collect()}
    for i, (text, secret) in enumerate(texts.items()):
        assert labels.get((i, secret)) == 1, text
    assert {r.before for r in found.filter("doc_id = 4").collect()} == {"", "aws_secret_access_key = "}
    assert secret_scan.find_candidates(docs(spark, [(1, "the secret of a good token is short", "a")])).count() == 0


def test_slots_are_a_permutation():
    for count in (1, 2, 3, 1000, 4097):
        assert sorted(training_order.permute(np.arange(count), count, key=5)) == list(range(count))


def test_shards_hold_every_token_once(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows, folder = odd_rows() + [(20, " a  b\t c \n", "a"), (21, "x　 y\n\nz", "a")], scratch_dir(spark, "test-shards")
    index = training_order.write_training_order(docs(spark, rows), ranks, folder, length=64, shard_sequences=50).collect()
    slots = list(training_order.read_slots(folder, 0, len(index) + 9, length=64, shard_sequences=50))
    assert sorted(r.slot for r in index) == list(range(len(slots)))
    with open(ranks, "rb") as file:
        encoder = training_order.Encoder(file.read())
    texts = [t for _, t, _ in rows]
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert ids.tolist() == encoder.bpe.encode_ordinary(text or "")
    assert sum(r.n_tokens for r in index) == sum(len(encoder.bpe.encode_ordinary(t)) + 1 for t in texts if t)
    later = next(training_order.read_slots(folder, 70, 1, length=64, shard_sequences=50))
    assert (later == slots[70]).all()
