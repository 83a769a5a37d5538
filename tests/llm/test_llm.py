"""The llm operators against brute force, round trips and held-out labels, on small rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import re

import numpy as np
import pandas as pd

from panelkit.llm import boilerplate, chat, duplicates, mixing, packing, pages, privacy, quality, tokens, toxicity, vectors
from panelkit.llm.storage import written

DOCUMENTS = "doc_id long, text string, source string, node long"  # node: a name that operators use inside


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, i) for i, t in enumerate(texts)], DOCUMENTS)


def words(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def test_chat_round_trip(spark):
    # Made-up turns, some of which look like the template's own marks.
    texts = ["hello", None, "", "<|end|>", "a<\\|turn|>b<", "|part|>\n\\", "<\\\\|text|>"]
    rows = [(1, i, role, t) for i, (t, role) in enumerate(zip(texts, ["user", "user", "assistant", "assistant", None, "<|end|>", "assistant"]))]
    found = chat.conversation_digests(spark.createDataFrame(rows + rows[:1], "conv_id long, turn long, role string, text string")).first()
    ordered = [rows[0], *rows]
    turns = "".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in ordered)
    loss = "".join(t or "" for _, _, role, t in ordered if role == "assistant")
    assert found["n_turns"] == len(ordered)
    assert found["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
    assert (found["loss_chars"], found["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_text_statistics_match_brute_force(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", " \n\t", "a b c d e", "a b c d e f a b c d e", "x " * 40, "l #1\n\nl #1\nm|\n l #1", "É Ü!! " * 3]
    texts += [" ".join(rng.choice(["a", "b"], 30)) for _ in range(20)]
    for row in quality.text_statistics(documents(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row["n_words"] == len(found) and row["word_chars"] == sum(map(len, found))
        assert row["n_repeat_words"] == len(repeated)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_rules_separate_labelled_documents(spark):
    rng = np.random.default_rng(2)
    texts = [words(rng, 40) if i % 4 else words(rng, 40).replace(" ", " ### ") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(120)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(documents(spark, texts), labels).collect()}
    assert kept == {i: i % 4 > 0 for i in range(200)}
    unlabelled = quality.judge_quality(documents(spark, texts), labels.limit(0))
    assert unlabelled.filter("kept").count() == 200


def test_main_text():
    # Made-up page with an unclosed tag, furniture by tag and by class, and a script that holds markup.
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies, please agree.</div><article><h1>Head&amp;line</h1>"
        "<p>One  long\n sentence, with &eacute; and more text.<p>Two <b>bold</b>, again.<ul><li>Item</li></ul></article>"
        "<div id='comments'><p>A reader says a lot, at length, here.</p></div><footer>(c)</footer></body></html>"
    )
    assert pages.main_text(page) == "Head&line\nOne long sentence, with é and more text.\nTwo bold, again.\nItem"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>x</nav>") == ""
    assert pages.main_text("plain < text") == "plain < text"


def test_identifiers_and_disclosing_words(spark):
    # Made-up personal data.
    rng = np.random.default_rng(3)
    texts = [f"{words(rng, 8)} Zorbax {words(rng, 3)} zor@x.example {words(rng, 9)}" for _ in range(6)]
    texts += [words(rng, 20) for _ in range(40)] + ["ip 1.2.3.4, 1.2.3.400, card 4111 1111 1111 1111 or 4111 1111 1111 1112", None, ""]
    found = {r["doc_id"]: r["spans"] for r in privacy.find_personal_data(documents(spark, texts)).collect()}
    assert all([s["kind"] for s in found[i]] == ["email", "term"] and texts[i][slice(*found[i][1][1:3])] == "Zorbax" for i in range(6))
    assert [(s["kind"], s["value"]) for s in found[46]] == [("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111")]
    assert not any(found[i] for i in [*range(6, 46), 47, 48])
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(documents(spark, texts)).collect()}
    assert "[EMAIL]" in clean[0] and "Zorbax" not in clean[0] and clean[6] == texts[6] and clean[47] is None


def test_copies_take_no_evidence_away(spark):
    # Made-up personal data: five texts of their own, one of them copied 40 times.
    rng = np.random.default_rng(14)
    texts = [f"{words(rng, 8)} Zorbax {words(rng, 3)} zor@x.example {words(rng, 9)}" for _ in range(5)]
    texts += texts[:1] * 40 + [words(rng, 20) for _ in range(40)]
    found = privacy.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert all([s["value"] for s in r["spans"]] == ["zor@x.example", "Zorbax"] for r in found[:45])
    # Edited copies of one passage are no evidence for its words.
    passage = texts[0].split()
    edited = [" ".join([*passage[:at], f"changed{at}", *passage[at + 1 :]]) for at in range(len(passage)) if passage[at] != "zor@x.example"]
    found = privacy.find_personal_data(documents(spark, edited + texts[45:])).collect()
    assert not any(s["kind"] == "term" for r in found for s in r["spans"])


def test_disclosing_words_are_found_far_from_the_identifier(spark):
    # Made-up personal data; the last text has the name 300 characters after the address.
    rng = np.random.default_rng(15)
    texts = [f"{words(rng, 8)} Zorbax {words(rng, 3)} zor@x.example {words(rng, 9)}" for _ in range(5)]
    texts += [words(rng, 20) for _ in range(40)] + [f"zor@x.example {words(rng, 50)} Zorbax"]
    found = privacy.find_personal_data(documents(spark, texts)).filter("doc_id = 45").first()
    assert [s["value"] for s in found["spans"]] == ["zor@x.example", "Zorbax"]


def test_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = words(rng, 120).split()
    texts = [None, "", "one two", "ONE two", " ".join(base)] + [words(rng, 30) for _ in range(10)]
    for _ in range(60):  # copies with one to four changed words, similar to some of each other only
        copy = list(base)
        for at in rng.integers(0, 120, rng.integers(1, 5)):
            copy[at] = "changed"
        texts.append(" ".join(copy))

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    rows = duplicates.find_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == root
    assert [r["n_shingles"] for r in rows] == [len(s) for s in sets]
    assert duplicates.find_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [v + rng.normal(size=16) * 0.15 for v in rng.normal(size=(20, 16)) for _ in range(6)]
    rows = [r.tolist() for r in [*rows, rows[0]]]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    frame = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>")
    found = vectors.find_similar(frame).orderBy("vec_id").collect()
    unit = np.array(rows, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert [r["n_links"] for r in found] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist() + [0] * len(odd)
    assert all(r["kept"] for r in found[-len(odd) :]) and not found[len(rows) - 1]["kept"]


def test_mix_stays_within_a_block_of_its_targets(spark):
    # One source has a third of the documents, 19 share the rest.
    blocks = {"large": 9500} | {f"small {i}": 1000 for i in range(19)}
    weights = {s: n**0.5 for s, n in blocks.items()} | {"none": 0.0}
    total, placed = sum(weights.values()), dict.fromkeys(blocks, 0)
    for now, (s, block) in enumerate(mixing.schedule(blocks | {"none": 5}, weights), 1):
        assert block == placed[s]
        placed[s] += 1
        if max(placed[x] / blocks[x] for x in blocks) < 1:
            assert all(abs(n - weights[x] * now / total) < 1 for x, n in placed.items())
    assert placed == blocks
    rows = documents(spark, ["t"] * 300, "a").union(documents(spark, ["t"] * 20, None)).union(documents(spark, ["t"] * 7, "none"))
    mixed = mixing.mix_sources(rows, {"a": 1.0, "": 1.0}, block=5).orderBy("mix_slot", "mix_place").collect()
    assert len(mixed) == len({(r["mix_slot"], r["mix_place"]) for r in mixed}) == 327
    assert [sum(r["source"] is None for r in mixed[:n]) for n in (10, 20, 30, 40)] == [5, 10, 15, 20]
    assert all(r["source"] == "none" for r in mixed[-7:])


def test_boilerplate_is_relative_to_the_site(spark):
    rng = np.random.default_rng(6)
    own = [f"{words(rng, 12)}\n\nMenu \n{words(rng, 9)}" for _ in range(8)]
    copies = ["same text here\nand here"] * 5
    rows = documents(spark, [*own, *copies, None, ""], "a").union(documents(spark, [f"Menu\n{words(rng, 5)}"], "b"))
    found = {(r["source"], r["doc_id"]): r["text"] for r in boilerplate.drop_boilerplate(rows).collect()}
    assert [found["a", i] for i in range(8)] == [t.replace("Menu \n", "") for t in own]
    assert found["a", 8] == copies[0] and found["a", 13] is None and found["b", 0].startswith("Menu")


def test_short_pages_lose_their_boilerplate_too(spark):
    rng = np.random.default_rng(12)
    notice = words(rng, 30)
    own = [words(rng, 3) for _ in range(6)]
    rows = documents(spark, [f"{notice}\n{t}" for t in own] + [notice])
    assert [r["text"] for r in boilerplate.drop_boilerplate(rows).orderBy("doc_id").collect()] == [*own, ""]


def test_toxicity_carries_over_to_unlabelled_documents(spark):
    rng = np.random.default_rng(7)
    texts = [words(rng, 60) + (" vile awful " + words(rng, 10) + " vile" if i % 5 == 0 else "") for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(documents(spark, texts), labels).collect()}
    assert all(scored[i] == int(i % 5 == 0) for i in range(400)) and scored[400] == scored[401] == 0


def test_toxic_words_of_a_rarer_language_stand_out(spark):
    # Made up: 300 texts in one language, 40 in another with five toxic ones.
    rng = np.random.default_rng(9)
    common = [(words(rng, 30) + (" vile" if i % 5 == 0 else ""), i % 5 == 0) for i in range(300)]
    rare = [(words(rng, 30) + (" feo" if i < 5 else ""), i < 5) for i in range(40)]
    learned = toxicity.learn_toxic_words(spark.createDataFrame(common + rare, "text string, toxic boolean"))
    assert set(learned.scores) == {"vile", "feo"}


def test_packing_loses_nothing(spark):
    vocabulary = open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8").read()
    encoder = tokens.Encoder(vocabulary)
    rng = np.random.default_rng(8)
    texts = [None, "", "It's <|endoftext|> \x01 fine!! <|ENDOFTEXT|>", *(words(rng, int(n)) for n in rng.integers(1, 90, 80))]
    assert all(a.tolist() == encoder._ids(t).tolist() for a, t in zip(encoder.encode(texts[1:]), texts[1:]))
    packed = packing.pack_documents(documents(spark, texts), capacity=128, keep_ids=True).toPandas()
    for doc_id, part in packed.sort_values("piece").groupby("doc_id"):
        assert np.concatenate(part["ids"].tolist()).tolist() == [*encoder._ids(texts[doc_id] or "").tolist(), 0]
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = (packed["offset"] + packed["length"]).groupby(packed["sequence_id"])
    assert (ends.shift(fill_value=0) == packed["offset"]).all() and ends.max().max() <= 128
    assert packed["sequence_id"].nunique() <= 1.05 * packed["length"].sum() / 128 + 1


def test_block_pairs_of_a_large_bucket_spread_over_tasks(spark, monkeypatch):
    def task_of(block, threshold):
        from pyspark import TaskContext

        return pd.DataFrame({"a": [TaskContext.get().partitionId()], "b": [-1]})

    monkeypatch.setattr(duplicates, "BLOCK", 100)
    rows = written(spark.range(1000).selectExpr("id as node", "if(id < 990, 7L, id) as bucket"), "test")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert duplicates._compared(rows, "bucket", task_of, 85).select("a").distinct().count() == 8
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
