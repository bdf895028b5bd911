"""The text operators against plain Python, on small texts made up here, with nulls, ties and odd ones among them."""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from courtline.llm import (byte_pairs, exact_dedup, fingerprints, language, line_dedup, near_dedup, quality,
                           repeated_passages, source_mix, toxicity)

SPACE = r"[\x20\x09-\x0D]+"


def split(text):
    return [w for w in re.split(SPACE, text or "") if w]


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, edited copies, shared passages and lines, and odd texts."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ü,", "THE"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice("     \n") for _ in range(n))
    base = [text(n) for n in (3, 60, 90, 120, 200)]
    out = [None, "", " \n\t", "one", "One", "a b c", "a  b\tc", "x" * 50_000, "\n\n"]
    for one in base:
        out += [one, one, one.replace(" ", "  ")]
        for _ in range(6):
            own = one.split(" ")
            own[draw.randrange(len(own))] = "edited"
            out.append(" ".join(own))
        out.append(text(20) + one + text(20))
    draw.shuffle(out)
    return list(enumerate(out, 10))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns take names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 0, "s") for i, t in rows],
                                 "doc_id long, text string, digest string, n int, source string").cache()


def answers(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_exact_duplicates(docs, rows):
    text = {i: re.sub(SPACE, " ", t or "") for i, t in rows}
    groups = collections.defaultdict(list)
    for i, t in text.items():
        groups[t].append(i)
    want = sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                  for i, t in text.items())
    assert answers(exact_dedup.exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want


def test_repeated_passages(docs, rows):
    first, want = {}, []
    for i, t in rows:
        own = split(t)
        for j in range(len(own) - 49):
            first.setdefault(tuple(own[j:j + 50]), i)
    for i, t in rows:
        own = split(t)
        gone = {k for j in range(len(own) - 49) if first[tuple(own[j:j + 50])] < i for k in range(j, j + 50)}
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        want.append((i, len(own), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    assert any(n for _, _, n, _ in want)
    found = repeated_passages.remove_repeated_passages(docs)
    assert answers(found, "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(want)


def test_passages_of_rows_that_share_an_id(spark):
    text = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    rows = [(1, text(0, 200)), (1, text(300, 420)), (2, text(20, 90)), (2, text(310, 380) + " end"), (2, "short"), (2, None),
            (3, text(0, 200)), (None, text(0, 200))]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found.collect()) == [
        (0, 200, 0), (1, 120, 0), (1, 200, 0), (2, 0, 0), (2, 1, 0), (2, 70, 70), (2, 71, 70), (3, 200, 200)]


def near_groups(rows):
    """Compare every two documents."""
    sets = {}
    for i, t in rows:
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(t)]
        sets[i] = {tuple(own[j:j + 4]) for j in range(max(1, len(own) - 3))} if own else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return sorted((i, len(s), label[i], label[i] == i) for i, s in sets.items())


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 300])
def test_near_duplicates(docs, rows, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    found = near_dedup.near_duplicates(docs)
    assert answers(found, "doc_id", "n_shingles", "component_id", "kept") == near_groups(rows)


def test_crowds_of_chained_and_merely_similar_texts(spark, monkeypatch):
    """Texts linked only through others, and a family too unlike to be linked but alike enough to share bands."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[k * 6:k * 6 + 100]) for k in range(45)]
    for _ in range(40):
        own = [f"v{i}" for i in range(120)]
        for at in draw.sample(range(120), 5):
            own[at] = f"e{draw.random()}"
        texts.append(" ".join(own))
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    want = near_groups(rows)
    assert 10 < len({label for _, _, label, _ in want}) < len(texts) - 40
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert answers(found, "doc_id", "n_shingles", "component_id", "kept") == want


def without_repeated_lines(rows, min_chars):
    """Try every run of lines that are not blank."""
    lines, first, want = {i: (t or "").split("\n") for i, t in rows}, {}, []
    full = {i: [(k, x.strip(" \t\n\v\f\r")) for k, x in enumerate(own) if x.strip(" \t\n\v\f\r")]
            for i, own in lines.items()}
    runs = [(i, j, tuple(x for _, x in own[j:j + n])) for i, own in full.items()
            for n in range(1, len(own) + 1) for j in range(len(own) - n + 1)]
    for i, j, run in runs:
        first[run] = min(first.get(run, (i, j)), (i, j))
    gone = {i: set() for i in lines}
    for i, j, run in runs:
        if sum(map(len, run)) >= min_chars and first[run] < (i, j):
            gone[i].update(k for k, _ in full[i][j:j + len(run)])
    for i, own in lines.items():
        for (k, _), (m, _) in zip(full[i], full[i][1:]):
            if k in gone[i] and m in gone[i]:
                gone[i].update(range(k, m))
        want.append((i, len(own), len(gone[i]), "\n".join(x for k, x in enumerate(own) if k not in gone[i])))
    return sorted(want)


def test_repeated_lines(docs, rows):
    want = without_repeated_lines(rows, 40)
    assert any(n for _, _, n, _ in want)
    assert answers(line_dedup.remove_repeated_lines(docs), "doc_id", "n_lines", "n_removed", "text") == want


@pytest.mark.parametrize("min_chars", [1, 9, 40])
def test_repeated_runs_of_every_length(spark, min_chars):
    draw = random.Random(min_chars)
    rows = [(1, "fifteen letters\n" * 3), (2, "own\n" + "fifteen letters\n" * 3)]
    rows += [(i, "\n".join(draw.choice(["a", "bc", " def", "ghij klmno", "", "p" * 39, "q" * 40, str(i)])
                           for _ in range(draw.randint(1, 30)))) for i in range(3, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = answers(line_dedup.remove_repeated_lines(docs, min_chars), "doc_id", "n_lines", "n_removed", "text")
    assert found == without_repeated_lines(rows, min_chars)


def test_blank_lines_do_not_end_a_repeated_run(spark):
    menu = "Home page\n\nAbout us\n \t\nOur products\n\n\nTerms of use"
    docs = spark.createDataFrame([(1, menu), (2, f"own\n\n{menu}\n\nwords")], "doc_id long, text string")
    assert answers(line_dedup.remove_repeated_lines(docs), "doc_id", "n_removed", "text") == [
        (1, 0, menu), (2, 8, "own\n\n\nwords")]


def test_tokens_are_those_of_the_public_library():
    table = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    ours = byte_pairs.BytePairs(table)
    theirs = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ours.ranks, special_tokens={})
    draw = random.Random(1)
    parts = ["a", "b", "é", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "1", "²", "'s", "'", "!", "漢", "🙂", "q" * 40]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 14))) for _ in range(5000)]
    for text, ids in zip(texts, ours.encode(texts)):
        ids = np.frombuffer(ids, np.int32)
        assert ids.tolist() == theirs.encode_ordinary(text)
        assert ours.decode(ids).tobytes() == text.encode()


def test_fingerprints(docs, rows):
    order = [t or "" for _, t in sorted(rows, reverse=True)]
    want = {}
    for k, (i, _) in enumerate(sorted(rows, reverse=True)):
        text, after = order[k], order[(k + 1) % len(order)]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        sets = [{tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set() for w in map(split, (text, edited, after))]
        like = [len(sets[0] & s) / len(sets[0] | s) if sets[0] | s else 1.0 for s in sets[1:]]
        want[i] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), *like)
    for r in fingerprints.compare_with_next(docs).collect():
        n, digest, near_edited, near_next = want.pop(r.doc_id)
        assert (r.n_chars, r.edited_sha256) == (n, digest)
        assert abs(r.near_edited - near_edited) < 0.2 and abs(r.near_next - near_next) < 0.2
    assert not want


def cheapest_mix(patterns, quotas, passes):
    """Try every way to hand out words: the fewest left missing, then the least repetition."""
    best = {tuple(quotas): 0}
    for sources, words in patterns:
        new = {}
        for left, cost in best.items():
            for parts in itertools.product(*[range(left[s] + 1) for s in sources]):
                n = sum(parts)
                if n <= passes * words:
                    now = list(left)
                    for s, part in zip(sources, parts):
                        now[s] -= part
                    total = cost + sum(max(0, n - k * words) for k in range(1, passes))
                    new[tuple(now)] = min(new.get(tuple(now), total), total)
        best = new
    return min((sum(left), cost) for left, cost in best.items())


def test_words_are_routed_at_the_least_cost():
    draw = random.Random(6)
    for _ in range(300):
        quotas = [draw.randint(0, 5) for _ in range(3)]
        patterns = [(sorted(draw.sample(range(3), draw.randint(1, 3))), draw.randint(0, 3)) for _ in range(4)]
        load = source_mix.route(patterns, quotas, 3)
        cost = sum(max(0, n - k * words) for n, (_, words) in zip(load, patterns) for k in (1, 2))
        assert (sum(quotas) - sum(load), cost) == cheapest_mix(patterns, quotas, 3), (patterns, quotas)


def test_mix_meets_targets(spark):
    assert source_mix.targets([100, 10, 50], [3, 1, 2], 1.5, 2) == [132.0, 20.0, 88.0]
    # The shared documents go to the source that has too few of its own.
    assert source_mix.route([([0], 100), ([0, 1], 40), ([1], 10)], [100, 50], 2) == [100, 40, 10]
    rows = [(i, "w " * (i % 7), s) for i, s in enumerate(["a", "b", None, "a"] * 50)] + [(900, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "array(source) as sources")
    taken, sources = source_mix.mix(docs, source_mix.three_one_two)
    got = taken.collect()
    assert len(got) == len(rows) and all(r.taken <= 2 * r["size"] for r in got)
    for s in sources.collect():
        assert abs(sum(r.taken for r in got if r.sources == [s.source]) - s.target) <= 1


def test_digests_are_merged_in_order(spark):
    # Equal digests then lie in several batches of a task.
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "4")
    many = spark.createDataFrame([(i % 7 or None, f"text {i % 50}") for i in range(900)], "doc_id long, text string").repartition(40)
    try:
        found = exact_dedup.exact_duplicates(many).collect()
        assert {(r.keep_id, r.group_size) for r in found} == {(1, 18)}
    finally:
        spark.conf.set(size, before)
    merged = exact_dedup.merge_runs(many.selectExpr("pmod(doc_id, 4) as run", "text as digest", "0 as n_bytes", "doc_id", "1L as n"), 1)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2 and "Aggregate" not in plan


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents made up here: ordinary ones, copies, near copies, repeated and missing ids, and columns of the stages' own names."""
    draw = random.Random(8)
    words = {"en": "the cat sleeps near an open window while rain falls on quiet streets and children read old books".split(),
             "de": "die katze schläft neben dem offenen fenster während regen auf stille straßen fällt und kinder bücher lesen".split()}
    text = lambda lang: " ".join(draw.choice(words[lang]) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 30)]
    rows += [(100, rows[3][1], "de"), (101, rows[3][1].replace(" ", "  "), "de"), (102, rows[4][1] + " more", "en")]
    odd = "#### 0101 %%%% 9999 &&&&"
    rows += [(200, "\x01\x02 ~~ {}[] |||" + odd, None), (7, "zz\x07qq\x07zz " * 30, None), (7, text("de"), "de"), (None, text("en"), "en"),
             (None, rows[5][1], "de"), (103, None, "en"), (104, "", None)]
    docs = spark.createDataFrame([(i, t, x, "s", "own digest", 5) for i, t, x in rows],
                                 "doc_id long, text string, lang string, source string, digest string, row_id int")
    return docs, rows


def test_pipeline_tells_rows_apart_that_share_an_id(spark, tmp_path, corpus):
    docs, rows = corpus
    spark.createDataFrame([(1, "http://a.example/1", "<html>")], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    texts = lambda df: collections.Counter((r.doc_id, r.text) for r in df.collect())
    start = texts(docs)
    found = corpus_pipeline.in_known_language(spark, docs, str(tmp_path))
    known = texts(found)
    assert found.columns == docs.columns and {r.digest for r in found.collect()} == {"own digest"}
    lost = start - known
    assert all(t is None or not t.strip() or "~~" in t or "\x07" in t for _, t in lost) and (103, None) in lost

    exact = texts(corpus_pipeline.without_exact_copies(spark, docs.union(docs.where("doc_id = 9")), ""))
    assert start - exact == collections.Counter([(i, t) for i, t, _ in rows if i in (100, 101, 104) or i is None and t == rows[5][1]])
    assert not exact - start

    near = texts(corpus_pipeline.without_near_copies(spark, docs, ""))
    assert sorted(i or 0 for i, _ in start - near) == [0, 100, 101, 102]


def test_pipeline_from_documents_to_tokens(spark, tmp_path, corpus):
    docs, rows = corpus
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "http://a.example/1", "<html>")], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in found}
    assert {0, 1, 2, 6, 7} <= ids and not ids & {100, 101, 102, 103, 104}
    coder = byte_pairs.BytePairs(byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)))
    texts = {t for _, t, _ in rows}
    assert all(coder.decode(np.array(r.ids)).tobytes().decode() in texts for r in found)
    none = tmp_path / "none"
    docs.where("false").write.parquet(str(none / "documents.parquet"))
    spark.read.parquet(str(tmp_path / "pages.parquet")).where("false").write.parquet(str(none / "pages.parquet"))
    assert corpus_pipeline.run(spark, str(none)).count() == 0


def test_mixed_documents_need_no_id_of_their_own(spark):
    rows = [(None, f"no id {i}", "s") for i in range(20)] + [(7, "same id", "s"), (7, "same id but longer", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = collections.Counter(map(tuple, corpus_pipeline.mixed_by_source(spark, docs, "").collect()))
    assert set(found) == set(rows) and set(found.values()) == {1, 2}
    # Half as many words again are wanted; the last document taken stays whole.
    words = sum(n * len(split(text)) for (_, text, _), n in found.items())
    assert 0 <= words - 1.5 * sum(len(split(text)) for _, text, _ in rows) < 4


@pytest.mark.parametrize("score, label", [(quality.quality_of_documents, "quality"), (toxicity.toxicity_of_documents, "toxic")])
def test_held_out_accuracy(spark, data_root, score, label):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null")
    found = score(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert sum(p == y for p, y in found) >= 0.95 * len(found) > 0


def test_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.languages_of_documents(spark, folder).join(known, "doc_id").collect()
    assert sum(r.language == r.lang for r in found) >= 0.97 * len(found)


def test_rare_languages_are_learned(spark):
    rare = {"el": "Η γάτα κοιμάται στον ήλιο δίπλα στο παράθυρο", "ru": "Кошка спит на солнце рядом с открытым окном",
            "zh": "猫在打开的窗户旁边的阳光下睡觉"}
    rows = [(i, f"The cat sleeps in the sun beside window number {i}", "en") for i in range(200)]
    rows += [(None if lang == "el" else 500 + i, text, lang) for i, (lang, text) in enumerate(rare.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.learn(docs, 20)[0] == ["el", "en", "ru", "zh"]
    found = language.identify_language(docs).where("doc_id is null or doc_id >= 500")
    assert answers(found.fillna(499), "doc_id", "language", "kept") == [(499, "el", True), (501, "ru", True), (502, "zh", True)]


def test_pages_name_the_language_of_short_texts(spark):
    rows = [(i, "The cat sleeps in the sun beside the window", "en") for i in range(9)]
    rows += [(10 + i, "Die Katze schläft neben dem Fenster in der Sonne", "de") for i in range(9)]
    rows += [(20, "A.", None), (21, "Re.", None), (22, None, None), (23, " ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", '<html lang="de">') for i in (20, 22)],
                                  "doc_id long, url string, html string")
    assert answers(language.identify_language(docs, pages).where("doc_id >= 20"), "doc_id", "language", "kept") == [
        (20, "de", True), (21, "und", True), (22, "und", False), (23, "und", False)]


def test_all_pages_of_a_host_count(spark):
    pages = [(1, "http://a.example/1", "<html>")] + [(None, "http://a.example/about", '<html lang="de">')] * 5
    pages = spark.createDataFrame(pages, "doc_id long, url string, html string")
    (found,) = language.page_evidence(pages, ["de", "en"]).collect()
    assert found.before[0] > found.before[1] + 1


def test_empty_table(docs):
    none = docs.where("false")
    labels = none.selectExpr("doc_id", "1 as quality", "1 as toxic")
    for found in (exact_dedup.exact_duplicates(none), repeated_passages.remove_repeated_passages(none),
                  near_dedup.near_duplicates(none), line_dedup.remove_repeated_lines(none),
                  fingerprints.compare_with_next(none), quality.score_quality(none, labels),
                  toxicity.score_toxicity(none, labels), language.identify_language(none.selectExpr("*", "'en' as lang")),
                  source_mix.mix(none.selectExpr("*", "array(source) as sources"), source_mix.three_one_two)[0]):
        assert found.count() == 0
