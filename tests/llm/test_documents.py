"""Chats, quality rules, secrets, mixing, lists, token files and the classifier."""

import hashlib
import json
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, made_up, words
from tickhouse.llm import (chat_format, mixing, quality_classifier, quality_rules, secret_scan, token_counts,
                           url_filter)
from tickhouse.session import fresh_path


def test_chats_read_back(spark):
    # Made-up turns, some with the template's own control strings.
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "a\n", "<", "<n|", "", "été"]
    turns = [[role, text] for text in odd for role in ("user", "assistant", "odd\nrole<n|")]
    records = [json.dumps({"messages": [{"role": r, "content": t} for r, t in turns]}),
               json.dumps({"prompt": odd[0], "completion": odd[1]}), "no json", None, json.dumps({"other": 1})]
    chats = chat_format.format_chats(spark.createDataFrame(list(enumerate(records)), "conv_id long, record string"))
    rows = {r.conv_id: r for r in chats.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                               chat_format.loss_text(F.col("runs")).alias("loss")).collect()}
    assert [list(t) for t in rows[0].turns] == turns
    assert rows[0].loss == "".join(t for r, t in turns if r == "assistant")
    assert [t.text for t in rows[1].turns] == odd[:2] and rows[1].layout == "prompt"
    assert all(rows[i].layout is None and rows[i].formatted is None for i in (2, 3, 4))


def test_chat_digests(spark):
    said = ["Hi <|im_end|>\n", "été\n", "", "<|im_start|>assistant"]
    turns = {1: [("user", said[0]), ("assistant", said[1]), ("tool", said[2]), ("assistant", said[3])], 2: [("user", "x")]}
    records = [(i, json.dumps({"messages": [{"role": r, "content": t} for r, t in t_]})) for i, t_ in turns.items()]
    found = chat_format.chat_digest(chat_format.format_chats(spark.createDataFrame(records, "conv_id long, record string"))).collect()
    for r in found:
        loss = "".join(t for role, t in turns[r.conv_id] if role == "assistant")
        every = "".join(f"{role}\n{t}\n" for role, t in turns[r.conv_id])
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (
            len(turns[r.conv_id]), hashlib.sha256(every.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert len(found) == 2


def test_a_very_long_turn(spark):
    record = F.concat(F.lit('{"prompt":"a","completion":"'), F.repeat(F.lit("b"), 21_000_000), F.lit('"}'))
    long = chat_format.format_chats(spark.range(1).select(F.col("id").alias("conv_id"), record.alias("record")))
    assert [tuple(r) for r in long.select("layout", F.length("formatted") > 21_000_000).collect()] == [("prompt", True)]


def test_quality_counts(spark):
    docs, texts = made_up(spark)
    for r in quality_rules.judge_quality(docs).collect():
        text = texts[r.doc_id]
        w, covered = words(text), set()
        runs = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        for k in range(len(w) - 4):
            if runs[tuple(w[k:k + 5])] > 1:
                covered |= set(range(k, k + 5))
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w)) and not (r.base_failed and r.kept)
    assert quality_rules.judge_quality(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_distances_against_plain_python(spark):
    """Five made-up languages; one has no name."""
    rng = random.Random(13)
    rows = []
    for i in range(300):
        lang = ["aa", "bb", "cc", "dd", None][i % 5]
        own = [f"{c}{lang or 'é'}{c}" for c in "abcdefghijklmnopqr"]
        rows.append((i, " ".join(rng.choice(own[:6] if rng.random() < 0.6 else own).title() + rng.choice(["", "", ".", "7", "#"])
                                 for _ in range(rng.randrange(5, 120))), lang))
    found = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    result = {r.doc_id: r for r in found}

    def distance(p, q):
        def part(x, m):
            return x * np.log2(x / m) if x > 0 else 0.0
        return max(0.0, sum(part(x, (x + y) / 2) + part(y, (x + y) / 2) for x, y in zip(p, q)) / 2) ** 0.5
    for lang in {r[2] for r in rows}:
        texts = {i: t for i, t, x in rows if x == lang}
        held = Counter(w for t in texts.values() for w in set(words(t.lower())))
        common = sorted(w for w, _ in sorted(held.items(), key=lambda x: (-x[1], x[0]))[:12])
        by_word, by_character = {}, {}
        for i, t in texts.items():
            w = words(t.lower())
            counts = [w.count(c) for c in common]
            by_word[i] = np.array([len(w) - sum(counts), *counts]) / len(w)
            classes = [len(re.findall(p, t)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\x00-\x7F]", "#", r"\.", " ")]
            by_character[i] = np.array(classes) / len(t)
        judged = [i for i in texts if result[i].n_words >= 50 and not result[i].base_failed]
        for shares, name in ((by_word, "word_distance"), (by_character, "character_distance")):
            mean = np.mean([shares[i] for i in judged], axis=0)
            assert all(result[i][name] == pytest.approx(distance(shares[i], mean), abs=1e-7) for i in texts)


def test_text_without_common_words_is_rejected(spark):
    rng = random.Random(4)
    other = ["".join(rng.choice("aeiourstn") for _ in range(5)) for _ in range(400)]
    common = ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "ist", "nicht"]
    texts = [" ".join(rng.choice(common if rng.random() < 0.35 else other) for _ in range(200)) for _ in range(20)]
    # A menu: as long as the prose, with two common words; and one too short to judge.
    texts += [" ".join([*rng.sample(other, 198), "der", "und"]), " ".join(rng.sample(other, 40))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in quality_rules.judge_quality(docs).where("not kept").collect()] == [20]


def test_secrets(spark):
    # Made-up credentials.
    texts = ["PassWord = 'abcdefgh12'", "été token:short", "AKIA" + "Z9" * 8, "x" + "0af9" * 9, None, "",
             'api_key="secret=abcdefgh"', "-----BEGIN RSA PRIVATE KEY-----", "tok en AKIA123"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = secret_scan.find_secrets(docs).withColumn("clean", secret_scan.redacted(F.col("text"), F.col("spans")))
    rows = {r.doc_id: r for r in found.collect()}
    got = {i: [tuple(s) for s in r.spans] for i, r in rows.items() if r.spans}
    assert got == {0: [("assign", 0, 22)], 2: [("access", 0, 20)], 3: [("hex", 1, 37)], 6: [("assign", 0, 24)],
                   7: [("private_key", 0, 31)]}
    assert rows[0].clean == "<assign>'" and rows[3].clean == "x<hex>" and rows[4].clean is None
    assert secret_scan.required_trigrams("ab[0-9]+(foo|barn)x?") == [frozenset({"foo", "bar"})]
    assert secret_scan.required_trigrams("[0-9a-f]+") == []


def test_secrets_against_a_plain_scan(spark):
    # Made-up credentials, and other words around them.
    rng = random.Random(11)
    parts = ["token=", "Secret: '", "api_key", "AKIA" + "Z9" * 8, "ghp_", "0af9" * 8, "Zz9_" * 10, "AIza", "npm_", "glpat-", "://user:pa55word@host", " ", "\n",
             "to\u212aen=abcdefgh12", "\u017fecret=abcdefgh12", "été ", "eyJ" + "a1" * 8 + ".", "SG."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(400)] + ["to\u212aen=abcdefgh12 api"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spans_col="held")
    want = {i: sorted((m.start(), k, m.end()) for k, rule in enumerate(secret_scan.RULES) for m in re.finditer(rule.pattern, text)
                      if m.end(rule.group) - m.start(rule.group) >= rule.min_length) for i, text in enumerate(texts)}
    assert {r.doc_id: [tuple(s) for s in r.held] for r in found.collect()} == {
        i: [(secret_scan.RULES[k].kind, a, b) for a, k, b in spans] for i, spans in want.items()}
    assert want[400] == [] and {k for spans in want.values() for _, k, _ in spans} >= {0, 1, 2, 5, 8 + 1, 8 + 2, 8 + 4, 8 + 7}


def test_private_keys_are_masked_whole(spark):
    # Made-up keys: random letters in the form of real ones.
    rng = random.Random(6)
    body = ["".join(rng.choice("ABCDEFghijkl0123+/") for _ in range(n)) for n in (64, 64, 64, 21)] + ["x9Q="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""]
    keys = ["\n".join([begin, *body, end]), "\r\n".join([begin, *fields, *body, end]), "\\n".join([begin, *body, end]),
            "\n".join(["-----BEGIN PGP PRIVATE KEY BLOCK-----", "Version: 1 (any)", "", *body, "=aBcD",
                       "-----END PGP PRIVATE KEY BLOCK-----"]),
            "\n".join([begin, *body]), "\n".join([begin, *fields, *body]), " ".join([begin, *body]), "\\n".join([begin, *body])]
    docs = spark.createDataFrame([(i, f"été {key}\nThe text goes on.") for i, key in enumerate(keys)], "doc_id long, text string")
    found = secret_scan.find_secrets(docs).select("doc_id", secret_scan.redacted(F.col("text"), F.col("spans")).alias("clean"))
    assert {r.doc_id: r.clean for r in found.collect()} == {
        i: "été <private_key>\nThe text goes on." for i in range(len(keys))}


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "b", "Z", None])) for i in range(3000)] + [(-1, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).toPandas()
    assert sorted(mix.doc_id) == sorted(r[0] for r in rows)
    assert (mix.taken == mix["copies"] * mix["size"]).all() and mix["copies"].between(0, 3).all()
    per = mix.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert per.target.sum() == pytest.approx(mix["size"].sum()) and (abs(per.taken - per.target) < 120).all()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(mix.doc_id, mix.taken)) == dict(zip(again.doc_id, again.taken))


def test_mix_of_odd_sources(spark):
    """Sources without words, and one whose largest document upsets its target."""
    rows = [(i, "w " * 20, "small") for i in range(100)] + [(200, "w " * 900, "small")] + [(300 + i, "w " * 100, "b") for i in range(60)]
    rows += [(1000 + i, None if i else " ", "none") for i in range(5)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,)).toPandas()
    assert len(mix) == len(rows) and mix.taken[mix.doc_id >= 1000].eq(0).all() and mix["copies"].between(0, 3).all()
    per = mix[mix["size"] > 0].groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(per.taken - per.target) < 0.05 * per.target).all()
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).isEmpty()


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 490)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # By weight 5, 2, 1: a stops at 30; the other 970 are shared 2 to 1.
    assert targets["a"] == 30 and targets["b"] == pytest.approx(970 * 2 / 3) and targets[None] == pytest.approx(970 / 3)


def test_url_lists_hold_for_their_time(spark):
    entries = spark.createDataFrame([("bad.org", "spam", "add", 10), ("bad.org", "spam", "remove", 20),
                                     ("ok.org/dir", "ads", "add", 15), (None, "x", "add", 1)],
                                    "key string, category string, action string, at long")
    pages = [(1, "http://u@www.Bad.org:80/x", 10), (2, "http://bad.org", 20), (3, "https://ok.org/dir/a?b", 99),
             (4, "https://ok.org/other", 99), (5, None, 12), (6, "http://notbad.org/", 12), (7, "http://bad.org", None)]
    seen = url_filter.listed_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_at long"), entries)
    assert {r.page_id: r.categories for r in seen.collect() if r.blocked} == {1: ["spam"], 3: ["ads"]}
    assert seen.count() == len(pages)


def test_url_lists_with_capital_letters(spark):
    entries = spark.createDataFrame([("Bad.org", "spam", "add", 10), ("bad.org", "spam", "remove", 20), ("OK.org/Dir/", "ads", "add", 1)],
                                    "key string, category string, action string, at long")
    pages = [(1, "http://bad.org/", 15), (2, "http://BAD.org/", 25), (3, "http://ok.org/Dir/x", 5), (4, "http://ok.org/dir/x", 5)]
    seen = url_filter.listed_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_at long"), entries)
    assert {r.page_id for r in seen.collect() if r.blocked} == {1, 3}


def test_url_lists_against_a_plain_scan(spark):
    rng = random.Random(8)
    hosts = [f"{a}{b}" for a in ("", "www.", "x.") for b in ("one.org", "two.net", "three.com")]
    entries = [(rng.choice(hosts) + rng.choice(["", "", "/a", "/a/b"]), rng.choice("pq"), rng.choice(["add", "add", "remove"]), rng.randrange(50))
               for _ in range(60)]
    pages = [(i, f"https://{rng.choice(hosts)}/{rng.choice(['', 'a', 'a/b', 'a/c', 'ab'])}", rng.randrange(60)) for i in range(300)]

    def listed(url, time):
        found = set()
        for key, category in {e[:2] for e in entries}:
            host, _, folder = key.partition("/")
            page_host, _, path = url.removeprefix("https://").partition("/")
            inside = f"{path}/".startswith(f"{folder}/") and page_host == host if folder else f".{page_host}".endswith(f".{host}")
            past = [(at, action) for k, c, action, at in entries if (k, c) == (key, category) and at <= time]
            if inside and past and max(past)[1] == "add":
                found.add(category)
        return sorted(found)
    seen = url_filter.listed_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_at long"),
                                      spark.createDataFrame(entries, "key string, category string, action string, at long"))
    assert {r.page_id: r.categories for r in seen.collect()} == {i: listed(url, time) for i, url, time in pages}


def test_token_files_of_any_block_size(spark):
    folder = fresh_path(spark, "token-test")
    system, path = token_counts.file_at(folder if ":" in folder else f"file://{folder}")
    system.create_dir(path)
    files = {"a": [5, 5, 9, 9, 1, 2, 3, 4, 5, 6, 7, 9, 8], "b": [9], "c": [], "d": [1] * 20 + [9]}
    for name, tokens in files.items():
        with system.open_output_stream(f"{path}/{name}.bin") as out:
            out.write(np.array(tokens, np.uint16).tobytes())
    for block in (1, 3, 100):
        rows = token_counts.count_document_tokens(spark, folder, separator=9, block=block).collect()
        got = sorted((r.path[-5], r.position, r.n_tokens) for r in rows)
        assert got == [("a", 0, 2), ("a", 1, 0), ("a", 2, 7), ("a", 3, 1), ("b", 0, 0), ("d", 0, 20)]


def test_classifier_on_held_out_labels(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1200):
        good = rng.random() < 0.7
        text = " ".join(rng.choice(["plain", "word", "text", "other"]) + rng.choice("abcdef") for _ in range(40))
        rows.append((i, text if good else text.replace("plaina", "nasty") + " nasty", "en", good))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(-1, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3] if r[0] % 7 else None) for r in rows if r[0] % 2], "doc_id long, good boolean")
    model = quality_classifier.co_train(docs, labels, ["lang"])
    scored = {r.doc_id: r.quality for r in quality_classifier.score_documents(docs, model).collect()}
    right = [(scored[i] >= 0.5) == good for i, _, _, good in rows if i % 2 == 0]
    assert len(scored) == 1201 and np.mean(right) > 0.97
    assert re.fullmatch(r"0\.\d+|1\.0|\d\.\d+e-\d+", str(scored[-1]))


def test_classifier_without_both_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, True), (2, True)], "doc_id long, good boolean")
    for known, want in ((labels, 0.75), (labels.select("doc_id", F.lit(False).alias("good")), 0.25), (labels.limit(0), 0.5)):
        model = quality_classifier.co_train(docs, known, ["lang"])
        assert [r.score for r in quality_classifier.score_documents(docs, model, score_col="score").collect()] == pytest.approx([want] * 2)
    model = quality_classifier.co_train(docs.limit(0), labels.limit(0), ["lang"])
    assert quality_classifier.score_documents(docs.limit(0), model).isEmpty()


def test_views_teach_each_other(spark):
    """Documents whose source says as much as their text: labels that only one
    view can give reach the other, both ways."""
    rng = random.Random(12)
    rows = []
    for i in range(1500):
        good = rng.random() < 0.5
        text = rng.choice(["fine", "neat"] if good else ["junk", "spam"]) if i % 3 else "plain"
        source = ("books" if good else "ads") if i % 3 != 1 else "mixed"
        rows.append((i, " ".join([text] * 3 + [rng.choice("abcdefgh") for _ in range(12)]), source, good))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] % 5 == 0], "doc_id long, good boolean")
    given = []
    model = quality_classifier.co_train(docs, labels, ["source"], sure=0.95, on_exchange=given.append)
    assert all(a > 50 and b > 50 for a, b in given)
    scored = {r.doc_id: r.quality for r in quality_classifier.score_documents(docs, model).collect()}
    assert np.mean([(scored[i] >= 0.5) == good for i, _, _, good in rows if i % 5]) > 0.97
