"""Corpus operators against plain-Python versions, round trips and held-out accuracy, on the small tables with
nulls, repeated rows and odd texts, and on made-up rows."""

import collections
import hashlib
import itertools
import os
import re
import time
import urllib.parse
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridstats.datasets import load
from gridstats.llm import (
    chat_format, exact_search, jaccard_join, language_codes, merge_dropout, packing, passages, queries, quality_rules,
    surrogates, url_filter,
)
from gridstats.llm.components import settled
from gridstats.session import checkpoint_dir
from tests.conftest import data_root

DOC = "doc_id long, text string"
LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(60_000))
# Made up for the test: null, empty, blank, one word, repeated, very long and non-Latin texts.
ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "a b", LONG, LONG, "日本語 ▁ \U0001F600 <|endoftext|>", "x" * 5000, "\n\n a  b \n"]


@pytest.fixture(scope="module")
def odd():
    return f"{data_root()}/odd"


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame(list(enumerate(ODD_TEXTS)), DOC)


def rows(df):
    return sorted(map(tuple, df.collect()))


def texts(spark, folder):
    return {r.doc_id: r.text for r in load(spark, folder, "documents").select("doc_id", "text").collect()}


def words(text):
    return (text or "").encode().split()


def statistics(text):
    w = words(text)
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    counts = collections.Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if counts[x] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), len(b"".join(w).decode()), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics(spark, odd, made_up):
    kept = ["doc_id", *quality_rules.STATISTICS[:5]]
    for docs, of in ((load(spark, odd, "documents"), texts(spark, odd)), (made_up, dict(enumerate(ODD_TEXTS)))):
        assert rows(quality_rules.text_statistics(docs).select(kept)) == sorted((i, *statistics(t)) for i, t in of.items())


def test_quality_rules_keep_good_documents(spark):
    folder = f"{data_root()}/sf0.01"
    judged = queries.quality_verdicts(spark, folder).join(load(spark, folder, "labels"), "doc_id").where("NOT base_failed").toPandas()
    assert judged.kept[judged.quality == 1].mean() > 0.98
    assert judged.kept[judged.quality == 0].mean() < 0.2


def test_no_labels_no_rules(spark, odd):
    labels = load(spark, odd, "labels").where("doc_id < 0")
    assert quality_rules.fit_rules(load(spark, odd, "documents"), labels) == []


def test_languages_of_held_out_documents(spark, made_up):
    folder = f"{data_root()}/sf0.01"
    found = queries.document_languages(spark, folder).join(load(spark, folder, "documents"), "doc_id").where("held_out").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97
    model = language_codes.fit_languages(load(spark, folder, "documents"))
    by_id = {r.doc_id: r for r in language_codes.identify_languages(made_up, model).collect()}
    assert [by_id[i].lang_pred for i in range(3)] == ["und"] * 3 and by_id[0].score == 0
    assert by_id[4].lang_pred == by_id[5].lang_pred
    assert language_codes.fit_languages(made_up.selectExpr("text", "cast(null as string) lang")) is None


def test_codewords_lie_apart():
    for n in (2, 4, 6, 20):
        code = language_codes.codewords(n)
        assert min((code[i] != code[j]).sum() for i, j in itertools.combinations(range(n), 2)) >= max(1, code.shape[1] // 4)


def test_chat_round_trip(spark, odd):
    made = [(-1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (-1, 1, "assistant", "\\<|im_end|>\\n"), (-2, 0, None, None)]
    turns = load(spark, odd, "conversations").select("conv_id", "turn", "role", "text")
    turns = turns.unionByName(spark.createDataFrame(made, turns.schema))
    expected = collections.defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        expected[r.conv_id].append((r.role or "", r.text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = queries.formatted_conversations(turns).collect()
    assert len(found) == len(expected)
    for r in found:
        own = expected[r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(loss), sha(loss))
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in own))


def test_template_that_rewrites_history():
    last_only = lambda turns, reply=False: "".join(f"[{t if i == len(turns) - 1 else '...'}]" for i, (_, t) in enumerate(turns))
    assert chat_format.locate_turns([("user", "a"), ("assistant", "b")], last_only) == ("[...][b]", None, [])


def test_url_rules(spark):
    urls = [(0, None), (1, "no scheme"), (2, "HTTP://WWW.Example.COM/en/a?x"), (3, "http://a.example.com/en/1"),
            (4, "http://example.com"), (5, "http://b.net/fr/#x"), (6, "http://notexample.com/en/")]
    parts = url_filter.with_host_and_path(spark.createDataFrame(urls, "page_id int, url string"))
    found = parts.select("page_id", "host", "path", url_filter.longest_rule(queries.URL_RULES)["rule"])
    assert rows(found) == [
        (0, "", "", None), (1, "", "", None), (2, "www.example.com", "/en/a", "www.example.com/en/"),
        (3, "a.example.com", "/en/1", "example.com/en/"), (4, "example.com", "", None), (5, "b.net", "/fr/", "net/fr/"),
        (6, "notexample.com", "/en/", "com/")]


def test_url_trees_on_held_out_urls(spark):
    pages = url_filter.with_host_and_path(load(spark, f"{data_root()}/sf0.1", "pages").select("page_id", "url"))
    pages = pages.withColumn("blocked", pages.host.rlike(queries.UNWANTED_HOSTS))
    judged = url_filter.fit_urls(pages.where("page_id % 4 <> 0")).judge(pages.where("page_id % 4 = 0")).toPandas()
    assert ((judged.verdict == "block") == judged.blocked).mean() > 0.97


def test_merge_dropout(spark, odd, made_up):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = merge_dropout.PieceModel.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    docs = load(spark, odd, "documents").select("doc_id", "text")
    plain = {r.doc_id: r.piece_ids for r in merge_dropout.encode_texts(docs, model, rate=0).collect()}
    assert all(plain[i] == (None if t is None else library.encode(t)) for i, t in texts(spark, odd).items())
    varied = merge_dropout.encode_texts(docs.unionByName(made_up.selectExpr("-1 - doc_id doc_id", "text")), model, rate=0.2, seed=1)
    assert sum(r.piece_ids != plain.get(r.doc_id) for r in varied.collect()) > 500
    assert varied.where("NOT lossless").isEmpty()
    decoded = {r.doc_id: r.text for r in merge_dropout.decode_texts(varied, model).collect()}
    assert all(decoded[-1 - i] == t for i, t in enumerate(ODD_TEXTS))
    encoder = merge_dropout.MergeEncoder(model, 0.2, 7)
    some, keys = [" wordbreaking", "\nlines", " straße"], np.arange(3, dtype=np.uint64)
    assert encoder._together(some, keys) == encoder._alone(some, keys)


def test_a_word_has_many_segmentations():
    model = merge_dropout.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder, keys = merge_dropout.MergeEncoder(model, 0.1, 0), merge_dropout.mix(np.arange(2_000, dtype=np.uint64))
    for word, encode in ((" segmentation", encoder._together), (" a", encoder._together), (" many" + "words" * 12, encoder._alone)):
        found = encoder.encode([word] * len(keys), keys)
        assert found == encode([word] * len(keys), keys) and len(set(found)) > (1 if word == " a" else 4)


def test_segmentations_are_found_once(monkeypatch):
    model = merge_dropout.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder, keys = merge_dropout.MergeEncoder(model, 0.1, 0), merge_dropout.mix(np.arange(6_000, dtype=np.uint64))
    some = [" segmentation", " of", "\nlines", " straße", "   ", " a▁b"] * 1_000
    expected, encoded, together = encoder._together(some, keys), [], encoder._together
    monkeypatch.setattr(encoder, "_together", lambda words, *rest: encoded.extend(words) or together(words, *rest))
    assert encoder.encode(some, keys) == expected and len(encoded) < 300


def test_packing(spark, odd, made_up):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = [r for r in queries.packed_documents(spark, odd).collect()]
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in pieces:
        by_doc[r.doc_id].append(r), by_sequence[r.sequence_id].append(r)
    for i, text in texts(spark, odd).items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(by_doc[i], key=lambda r: r.start)
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1] and sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1] and sum(r.length for r in own) <= 2048
    assert sum(r.length for r in pieces) > 0.99 * 2048 * len(by_sequence)


def test_first_fit_decreasing():
    bins, offsets = packing.first_fit_decreasing(np.array([3, 7, 5, 5, 2]), 10)
    assert bins.tolist() == [0, 0, 1, 1, 2] and offsets.tolist() == [7, 0, 0, 5, 0]


def test_exact_search(spark, odd):
    vectors = [(r.vec_id, r.embedding) for r in load(spark, odd, "embeddings").collect()]
    vectors += [(10_000, [1.0] * 64), (10_001, [1.0] * 64), (10_050, [1.0] * 64), (10_051, [float("nan")] * 64), (10_052, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = exact_search.whole_vectors(table)
    found = exact_search.top_k(whole.where("id % 50 = 0"), whole, 5, block=7, tile=20)
    usable = {i: np.floor(256 * np.array(v, float)) for i, v in vectors
              if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = []
    for i, v in usable.items():
        if i % 50 == 0:
            best = sorted((-int(v @ w), j) for j, w in usable.items() if j != i and len(w) == len(v))[:5]
            expected += [(i, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert rows(found) == sorted(expected)


def test_surrogates(spark, odd):
    # Made up for the test: none of these people, numbers and addresses are real.
    made = ["Mr. John Smith met Mrs Berg and Mrs Anna Berg at a.b@mail2.example.com, +1 (521) 555-2373 or 141.168.246.231.",
            "4111111111111111 a.b@mail2.example.com Frau Berg", None, "", "nothing 3.14 here"]
    found = [r.text for r in surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(made)), DOC), "k").orderBy("doc_id").collect()]
    assert found[2:] == made[2:]
    assert not any(x in found[0] + found[1] for x in ("Smith", "Berg", "a.b@", "555-2373", "141.168", "4111111111111111"))
    family = found[1].split()[-1]
    assert found[0].count(family) == 2 and found[1].split()[1] in found[0]
    digits = [int(c) for c in found[1].split()[0]][::-1]
    assert sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10
    docs = load(spark, odd, "documents").select("doc_id", "text")
    before = docs.selectExpr("doc_id", f"regexp_extract_all(text, r'{surrogates.ANY}', 0) old").where("size(old) > 0")
    after = surrogates.replace_personal_data(docs, "k").selectExpr("doc_id", f"regexp_extract_all(text, r'{surrogates.ANY}', 0) new")
    pairs = {p for r in before.join(after, "doc_id").collect() for p in zip(r.old, r.new, strict=True)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) and all(a != b for a, b in pairs)


def test_surrogates_cover_whole_names_and_numbers(spark):
    # Made up for the test: none of these people and numbers are real.
    made = ["Mr John Michael Smith, Mr J. Smith and Mr O'Brien left. Smith's car; O'Brien said so. Herr Dr. von Berg-Klein, Klein.",
            "+49 30 1234567", "+44 20 7946 0958", "+33 6 12 34 56 78", "06 12 34 56 78", "0049 30 1234567",
            "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32 EUR"]
    found = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(made)), DOC), "k").orderBy("doc_id").collect()
    names = re.fullmatch(r"Mr (\w+) (\w+) (\w+), Mr ([A-Z])\. (\w+) and Mr (\w+) left\. (\w+)'s car; (\w+) said so\. "
                         r"Herr Dr\. von (\w+)-(\w+), (\w+)\.", found[0].text).groups()
    assert names[2] == names[4] == names[6] and names[5] == names[7] and names[9] == names[10] and names[3] != "J"
    assert len(set(names)) == 7 and not set(names) & set(re.findall(r"\w+", made[0])) and found[0].n_replaced == 7
    for old, new in zip(made[1:], found[1:]):
        assert new.n_replaced == 1 and new.text[-6:] != old[-6:] and re.sub(r"\d", "0", re.sub("[A-Z]", "A", new.text)) == re.sub(
            r"\d", "0", re.sub("[A-Z]", "A", old))
    for r in found[6:]:
        iban = r.text.removesuffix(" EUR").replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_every_name_has_its_own_surrogate(spark):
    # Made up for the test: a register of 2,000 family names.
    names = [f"Q{''.join(chr(97 + n // 26**k % 26) for k in range(3))}" for n in range(2_000)]
    docs = spark.createDataFrame([(1, "\n".join(f"Mr {n}" for n in names))], DOC)
    found = surrogates.replace_personal_data(docs, "k").first().text.split("\n")
    assert len(set(found)) == len(names) and not {f"Mr {n}" for n in names} & set(found)


def removed(of, size=13):
    seen, out = set(), []
    for i in sorted(of):
        w = words(of[i])
        covered, own = [False] * len(w), set()
        for k in range(len(w) - size + 1):
            window = tuple(w[k : k + size])
            own.add(window)
            if window in seen:
                covered[k : k + size] = [True] * size
        seen |= own
        out.append((i, len(w), sum(covered), b" ".join(x for x, c in zip(w, covered) if not c).decode()))
    return out


def test_repeated_passages(spark, odd, made_up):
    for docs, of in ((load(spark, odd, "documents"), texts(spark, odd)), (made_up, dict(enumerate(ODD_TEXTS)))):
        assert rows(passages.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_text")) == removed(of)


def test_common_phrase_in_many_contexts(spark):
    # Made up for the test: one phrase of eight words in other contexts each time, some of them repeated.
    phrase = "all rights are reserved by the named owner"
    of = {i: " ".join([*(f"a{i % 150}x{k}" for k in range(9)), phrase, *(f"b{i % 70}x{k}" for k in range(9))]) for i in range(400)}
    docs = spark.createDataFrame(list(of.items()), DOC)
    found = passages.remove_repeated_passages(docs, shard_bytes=1_600)
    assert rows(found.select("doc_id", "n_words", "n_removed", "kept_text")) == removed(of)
    large = spark.createDataFrame([(i, 7, " ".join(f"word{k}" for k in range(i, i + 15)).encode(), i) for i in range(40)],
                                  "id long, key long, words binary, first long")
    firsts = passages._first_documents(large, 13, 1_600)
    assert firsts.where("size(firsts) > 1").isEmpty() and firsts.count() == 120


def test_long_words_are_told_apart(spark):
    """Made-up texts whose seventh word is long and differs in its last letter only."""
    text = lambda end: " ".join("x" * 100_000 + end if k == 6 else f"w{k}" for k in range(13))
    of = {1: text("a"), 2: text("b"), 3: text("a"), 4: "\xff" + text("b")}
    docs = spark.createDataFrame(list(of.items()), DOC)
    assert {r.doc_id: r.n_removed for r in passages.remove_repeated_passages(docs).collect()} == {1: 0, 2: 0, 3: 13, 4: 0}


def test_text_around_repeats_stays(spark):
    repeated = " ".join(f"w{k}" for k in range(15))
    docs = spark.createDataFrame([(1, repeated), (2, f"Title\n\n  first  line {repeated} end\n\tlast line\n")], DOC)
    found = {r.doc_id: r.cut_text for r in passages.remove_repeated_passages(docs).collect()}
    assert found == {1: repeated, 2: "Title\n\n  first  line end\n\tlast line\n"}


def linked(of, size, percent):
    sets = {}
    for i, text in of.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return sorted((i, find(i)) for i in sets if find(i) != i)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates(spark, odd, made_up, size, percent):
    rng = np.random.default_rng(0)
    base = [f"w{i}" for i in range(120)]
    # Copies with up to nine changed words: some are like each other but not like the first.
    edited = {1_000 + n: " ".join(np.where(rng.random(120) < n / 1500, "new", base)) for n in range(100)}
    for docs, of in ((load(spark, odd, "documents"), texts(spark, odd)), (made_up, dict(enumerate(ODD_TEXTS))),
                     (spark.createDataFrame(list(edited.items()), DOC), edited)):
        groups = jaccard_join.near_duplicate_groups(docs, size, percent)
        assert rows(groups.where("doc_id <> component_id")) == linked(of, size, percent)


def test_a_common_passage_makes_no_pairs(spark):
    """Made-up texts: 200 that share two thirds of their words, two of them alike otherwise too, and each one once more."""
    common = " ".join(f"c{i}" for i in range(80))
    made = {n: f"{common} " + " ".join(f"w{i}x{n if n != 150 or i < 2 else 90}" for i in range(40)) for n in range(200)}
    docs = spark.createDataFrame([(n + more, text) for n, text in made.items() for more in (0, 1_000)], DOC)
    sets = jaccard_join._sets(docs, 5)
    assert rows(jaccard_join._copies(sets)) == [(n, n + 1_000) for n in range(200)]
    rare = jaccard_join._rare_elements(sets.where("doc_id < 1000"), 80).selectExpr("shingle AS key", "doc_id", "doc_id AS component_id")
    assert rows(jaccard_join._across_groups(rare)) == [(90, 150)]
    groups = dict(rows(jaccard_join.near_duplicate_groups(docs)))
    assert groups == {n + more: 90 if n == 150 else n for n in range(200) for more in (0, 1_000)}


def test_copies_just_too_different_make_no_pairs(spark):
    """Made-up texts: 200 with three words of their own in a common text, two of them with the same ones but for one."""
    made = {n: " ".join(f"w{i}" if i % 50 != 20 else f"x{i}of{n if n != 150 or i > 100 else 90}" for i in range(150)) for n in range(200)}
    sets = jaccard_join._sets(spark.createDataFrame(list(made.items()), DOC), 3)
    rare = jaccard_join._rare_elements(sets, 90).selectExpr("shingle AS key", "doc_id", "doc_id AS component_id")
    assert rows(jaccard_join._across_groups(rare)) == [(90, 150)]


def test_settled_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {str(disk.getAllFiles().apply(i)) for i in range(disk.getAllFiles().size())}
    before = files()
    assert len(settled(spark.range(1_000).groupBy("id").count()).collect()) == 1_000
    deadline = time.monotonic() + 20
    while (left := {f for f in files() - before if "shuffle_" in f}) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left


def test_near_duplicates_leave_one_table(spark):
    """Tables of signatures and shingles, larger than the texts, go as soon as the groups are known."""
    folder = os.path.join(urllib.parse.urlparse(checkpoint_dir(spark)).path, "gridstats")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    text = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"{text} more"), (4, text[100:]), (5, "something else")], DOC)
    assert rows(jaccard_join.near_duplicate_groups(docs).select("doc_id", "component_id")) == [(1, 1), (2, 1), (3, 1), (4, 1)]
    assert len(set(os.listdir(folder)) - before) == 1


def test_pipeline(spark, odd):
    docs = load(spark, odd, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, odd)
    assert packed.select("doc_id").distinct().count() > 700


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(1)
    for size in [3, 9, 12, 40, 99, 140, 160, 230, 400, 1500] * 5:
        most = size * (100 - percent) // (100 + percent)  # replaced elements that leave the sets similar
        replaced = int(rng.integers(0, most + 1))
        a = rng.integers(0, 2**63, size, dtype=np.uint64)
        for b in (np.r_[a[replaced:], rng.integers(0, 2**63, replaced, dtype=np.uint64)], a[: -(-size * percent // 100)]):
            found, row = jaccard_join.signatures(np.r_[a, b], np.repeat([0, 1], [len(a), len(b)]), 2, percent)
            assert len(np.intersect1d(found[row == 0], found[row == 1]))


def test_long_white_space_is_tokenized(spark):
    """Made-up texts of white space that splitters give up on, against the tokenizer's own library."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 1_000_000, "a" + "\n" * 300_000 + " b  c", " " * 20_000 + "\nb" + "\t" * 15_000 + "c<|endoftext|>" + " " * 10_000, " " * 10_001 + "x"):
        assert packing.token_ids(text, ranks) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_very_long_values_are_replaced(spark):
    """A made-up name of 20,000 words and an address with 20,000 dots."""
    made = ["Mr " + "Berg Holm " * 10_000 + "came", "see a@" + "b." * 20_000 + "de now", "von jörg.müller@example.de"]
    found = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(made)), DOC), "k").orderBy("doc_id").collect()
    assert [r.n_replaced for r in found] == [1, 1, 1]
    assert "Berg" not in found[0].text and found[0].text.endswith(" came") and found[1].text.endswith(" now") and "rg.m" not in found[2].text


def test_passages_that_differ_in_one_word_stay(spark):
    """Made-up texts: the two words differ, though half of the bits of their hashes are the same."""
    shared = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{shared} n243554"), (2, f"{shared} n262159"), (3, f"{shared} n243554")], DOC)
    assert {r.doc_id: r.n_removed for r in passages.remove_repeated_passages(docs).collect()} == {1: 0, 2: 0, 3: 13}


def test_unknown_words_match_no_document():
    automaton = passages.SuffixAutomaton()
    automaton.add([1, 2, 3, 4], 7)
    automaton.finish()
    assert automaton.first_documents([9, 9, 9, 1, 2], 2) == [1 << 62] * 3 + [7]
