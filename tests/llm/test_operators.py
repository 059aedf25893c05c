"""The text operators on small made-up documents, odd rows included."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vaultline.llm import (byte_bpe, decontamination, language_model, licenses, line_quality, near_duplicates,
                           personal_data, quality, secrets, token_files)

SCHEMA = "doc_id long, text string, source string, n_chars long, size long, node string"


def made_up(n, seed=0):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdegiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    """Documents with columns that the operators must not mistake for their own."""
    return spark.createDataFrame([(i, t, "a", len(t or ""), 1, "x") for i, t in texts], SCHEMA)


ODD = [(None, "no id here"), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "é ß 漢字 🙂\r\n"), (6, made_up(30_000)), (7, "same text"), (7, "same text")]


def changed(text, places, seed):
    words, rng = text.split(" "), random.Random(seed)
    for i in rng.sample(range(len(words)), places):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def similar_groups(texts, n):
    """Brute force: smallest id that links of 80 % reach."""
    sets = {i: {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} for i, t in texts if (w := t.lower().split())}
    root = {i: i for i, _ in texts}
    for _ in range(len(root)):
        before = dict(root)
        for a in sets:
            for b in sets:
                if a < b and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low, high = sorted((root[a], root[b]))
                    root = {k: low if v == high else v for k, v in root.items()}
        if root == before:
            return root


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAF", 16)
    base = made_up(120, 1)
    texts = [(i, changed(base, i % 7, i)) for i in range(60)] + [(100 + i, made_up(60, 50 + i)) for i in range(20)]
    texts += [(200, base), (201, base.upper()), (202, "short one"), (203, "short one"), (204, "short")]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts), 4).collect()}
    assert got == similar_groups(texts, 4)


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, ODD)
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect())
    assert len(got) == len(ODD) and (1, 0, 1, True) in got and got[0][2:] == (None, True)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(ODD) - 1
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_items_in_short_and_long_documents(spark):
    items = [(i, made_up(n, 900 + i)) for i, n in enumerate([12, 25, 40, 70, 150])] + [(8, None), (9, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [(10 + i, f"{made_up(20_000 if i == 2 else 300, i)} {t.upper()} {made_up(99, 70 + i)}") for i, t in items[:5]]
    docs = documents(spark, texts + ODD)
    found = {(r.doc_id, r.item_id, r.n_shingles == r.n_found) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(10 + i, i, True) for i in range(5)}
    assert decontamination.without_benchmark(docs, benchmark).count() == len(ODD)
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_token_files_round_trip(spark, scratch):
    source = token_files.vocabulary()
    texts = ODD + [(20, "The end <|endoftext|> it's 12 o'clock"), (21, "Été. ÉTÉ!! été.'s İ> x\u0301, a\t'LL\u3000b's,")]
    token_files.write_tokens(documents(spark, texts), source, f"{scratch}/tokens")
    rows = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = True
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [token_files.END] for i, t in texts}
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: -1 if i is None else i)
    start = 0
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == expected[r.doc_id] and (r.start, r.n_tokens) == (start, len(expected[r.doc_id]))
        start += r.n_tokens


def test_new_words_are_encoded_together_and_once(monkeypatch):
    source = token_files.vocabulary()
    encoder, library = token_files._Encoder(source), Tokenizer.from_str(source)
    library.encode_special_tokens = True
    given, plain = [], encoder.plain

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    monkeypatch.setattr(encoder, "plain", Counted())
    rng = random.Random(6)
    # Made-up texts of letters, marks and white space that tokenizers treat differently.
    texts = ["".join(rng.choices("abcdeéßÜÿB12'st.,!\x00\x1c \n\t", k=rng.randint(0, 60))) for _ in range(2000)]
    odd = ["".join(rng.choices("aé \n'sİıσΣœ’—\u0301\xa0\u3000²漢😀", k=rng.randint(0, 60))) for _ in range(2000)]
    for some, calls in ((texts, 1), (texts[::-1], 1), (texts + odd, 2), ([], 2)):
        ids = encoder.ids(pa.array(some, pa.string())).to_pylist()
        assert [np.frombuffer(x, np.uint16).tolist() for x in ids] == [e.ids for e in library.encode_batch(some, add_special_tokens=False)]
        assert len(given) <= calls


@pytest.mark.parametrize("longest", [4, 6, 16])
def test_code_lengths_are_optimal_within_their_limit(longest):
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 0])
    lengths = token_files.code_lengths(counts, longest)
    assert lengths[-1] == 0 and lengths.max() <= longest and sum(2.0 ** -lengths[:-1]) == 1
    if longest == 16:
        assert lengths[:-1].tolist() == [9, 9, 8, 7, 6, 5, 4, 3, 2, 1]


def test_byte_bpe_round_trip_and_offsets(spark):
    ranks = byte_bpe.vocabulary()
    rows = byte_bpe.token_digests(documents(spark, ODD), ranks).collect()
    assert len(rows) == len(ODD) and all(r.same for r in rows)
    assert {r.doc_id: r.decoded_sha256 for r in rows}[5] == hashlib.sha256(ODD[5][1].encode()).hexdigest()
    tokens = byte_bpe.encode(documents(spark, ODD), ranks, offsets=True)
    assert {(r.doc_id, r.text) for r in byte_bpe.decode(tokens, ranks).collect()} == {(i, t or "") for i, t in ODD}
    smile = next(r for r in tokens.collect() if r.doc_id == 5)
    assert smile.offsets == sorted(smile.offsets) and smile.offsets[0] == 0 and smile.offsets[-1] <= len(ODD[5][1])


def test_byte_bpe_equals_tiktoken():
    import base64
    import tiktoken
    ranks = byte_bpe.vocabulary()
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("own", pat_str=pattern, special_tokens={},
                              mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab \n\t-=!1é漢 \x1c'st") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    assert [np.frombuffer(x, "<u4").tolist() for x in byte_bpe.Codec(ranks).encode(texts)] == [other.encode_ordinary(t) for t in texts]


def test_quality_grades_of_documents_held_out(spark):
    language = made_up(400).split()
    say = lambda i: " ".join(random.Random(i).choices(language, k=80))
    poor = lambda i: (say(i).upper().replace(" ", "!! "), 0)
    rude = lambda i: (say(i).replace(" ", " idiot ", 6), 1)
    good = lambda i: (say(i), 2)
    rows = [(i, *(poor, rude, good)[i % 3](i)) for i in range(600)]
    docs = documents(spark, [(i, t) for i, t, _ in rows] + [(None, None), (9999, None)])
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows if i < 450] + [(None, 1), (3, None)], "doc_id long, grade int")
    grades = quality.grades(docs, quality.fit(docs, ratings)).collect()
    kept = {r.doc_id: r.kept for r in grades}
    assert len(grades) == 602 and np.mean([kept[i] == (g == 2) for i, _, g in rows if i >= 450]) > 0.95
    assert quality.fit(docs, ratings.limit(0)) is None and quality.good_documents(docs, None).count() == 602


def test_personal_data(spark):
    # Numbers and addresses are made up; 4111111111111111 passes the Luhn check and the IBAN is the standard's own example.
    text = "Mail a.b@c-d.example, host 10.0.0.255 not 10.0.0.256; card 4111-1111 1111 1111, 4111111111111112. +1 (212) 555-0100. IBAN GB82 WEST 1234 5698 7654 32"
    found = {r.doc_id: r for r in personal_data.personal_data_digests(documents(spark, ODD + [(50, text)])).collect()}
    r = found[50]
    assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == (1, 1, 1, 1) and r.spans.endswith(f"iban:{text.index('GB82')}:{len(text)}")
    assert found[1].spans == "" and found[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_bank_accounts_before_other_capitals():
    # Published example accounts.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    text = f"IBAN {german} BIC COBADEFFXXX, account {british} {german} 12"
    found = [text[s.start:s.end] for s in personal_data.spans(text) if personal_data.KINDS[s.kind] == "iban"]
    assert found == [german, british, german]
    assert not personal_data.spans("IBAN DE89 3704 0044 0532 0130 01 BIC COBADEFFXXX")


def test_line_quality(spark):
    good = lambda i: "\n".join(made_up(12, 100 * i + k) + "." for k in range(8))
    poor = lambda i: "\n".join(" | ".join(made_up(12, 100 * i + k).split()) for k in range(8))
    rows = [(100 + i, good(i) if i % 2 else poor(i)) for i in range(200)]
    docs = documents(spark, rows + ODD)
    labels = spark.createDataFrame([(100 + i, i % 2) for i in range(150)] + [(None, 1)], "doc_id long, quality int")
    got = line_quality.line_quality(docs, line_quality.fit(docs, labels)).collect()
    kept = {r.doc_id: r.kept for r in got}
    assert len(got) == len(rows) + len(ODD) and np.mean([kept[100 + i] == bool(i % 2) for i in range(150, 200)]) > 0.95
    r = next(r for r in line_quality.line_quality(documents(spark, [(1, "a b c\na b c\n\n&d é")]), None).collect())
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (8, 9, 1, 1, 6, True)


def test_line_quality_of_mixed_documents(spark):
    prose = lambda seed, n: [made_up(12, 1000 * seed + k).capitalize() + "." for k in range(n)]
    menu = lambda seed, n: [" | ".join(made_up(12, 1000 * seed + 500 + k).split()) for k in range(n)]
    header = lambda i: [f"Sign up for letter {i % 3}"]
    known = [(i, header(i) + (prose(i, 6) if i % 2 else menu(i, 6))) for i in range(200)]
    # 72 words of prose between menus of different lengths. A single line takes its neighbours' label, so menus have two or more.
    mixed = [(1000 + i, menu(1000 + i, 2 + 8 * (i % 2)) + prose(1000 + i, 6) + menu(2000 + i, 2 * (i % 3))) for i in range(60)]
    docs = documents(spark, [(i, "\n".join(lines)) for i, lines in known + mixed])
    model = line_quality.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int"))
    assert len(model.shared) == 3
    got = {r.doc_id: r for r in line_quality.line_quality(docs, model).collect()}
    words_right = [abs(got[i].content_words - 72) <= 12 for i, _ in mixed]
    assert np.mean(words_right) > 0.9
    assert np.mean([got[i].kept == (2 * 72 >= got[i].n_words) for i, _ in mixed]) > 0.9
    assert 0 < sum(got[i].kept for i, _ in mixed) < 60


def test_copies_do_not_make_lines_shared(spark):
    page = "\n".join(made_up(9, k) for k in range(6))
    texts = [(i, page) for i in range(50)] + [(100 + i, f"{made_up(5, 100 + i)}\nread more here\n{made_up(5, 300 + i)}") for i in range(20)]
    assert len(line_quality.shared_lines(documents(spark, texts + ODD))) == 1
    assert len(line_quality.shared_lines(documents(spark, []))) == 0


def test_shared_lines_stay_shared_among_many_others(spark):
    # Made-up documents: ten share a line, and two million other lines come on top.
    few = spark.range(10).selectExpr("id AS doc_id", "concat('own words ', id, '\nread more here\nlast of ', id) AS text")
    many = spark.range(1000).selectExpr("id + 10 AS doc_id", "array_join(transform(sequence(1, 2000), x -> 'some line'), concat('\n')) AS text")
    assert len(line_quality.shared_lines(few)) == 1
    assert set(line_quality.shared_lines(few)) <= set(line_quality.shared_lines(few.union(many)))


def test_line_counts_equal_plain_ones(spark):
    rng = random.Random(3)
    texts = [(i, "".join(rng.choice(["a", "b", "é", "漢", "#", "|", " ", " ", "\n", "\t", "\r", "a b a b "]) for _ in range(rng.randint(0, 90)))) for i in range(300)]
    for r in line_quality.line_quality(documents(spark, texts), None).collect():
        text = texts[r.doc_id][1]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_secrets_are_found_and_masked(spark):
    # Every credential here is made up for the test.
    rng = random.Random(2)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n - 2)) + "a1"
    texts = [(i, f'{made_up(20, i)} token = "{key(40)}" {made_up(9, i)} 41115555{i:08d}') for i in range(40)] + ODD
    docs = documents(spark, texts)
    found = secrets.secrets(docs).collect()
    assert {r.doc_id for r in found if len(r.secret) == 40} == set(range(40)) and not [r for r in found if r.secret.isdigit()]
    clean = secrets.without_secrets(docs)
    rows = {r.doc_id: r for r in clean.collect()}
    assert clean.columns == docs.columns and clean.count() == len(texts)
    assert all('"[SECRET]"' in rows[i].text and rows[i].n_chars == len(rows[i].text) for i in range(8, 40))


def test_secrets_of_many_kinds(spark):
    # Every credential here is made up for the test.
    rng = random.Random(5)
    key = lambda n: "".join(rng.choice("0123456789abcdefghijkABCDEFGHIJK") for _ in range(n - 2)) + "a1"
    kinds = [lambda: ("aws_secret_access_key = ", key(40), ""), lambda: ("", "sk_" + "live_" + key(24), ""), lambda: ("Authorization: Bearer ", key(32), ""),
             lambda: ("", f"-----BEGIN RSA PRIVATE KEY-----\n{key(64)}\n{key(30)}==\n-----END RSA PRIVATE KEY-----", ""), lambda: ("", f"eyJ{key(20)}.eyJ{key(30)}.{key(43)}", ""),
             lambda: ('password = "', key(8), '"'), lambda: ("password: ", f"{key(4)}!{key(3)}$", ""), lambda: ("pwd='", f"a b,{key(3)}!", "'")]
    planted = [(100 * k + i, *kind()) for k, kind in enumerate(kinds) for i in range(5)]
    harmless = [(5000 + i, f"{made_up(20, i)} 41115555{i:08d} src/main/{made_up(1, i)}/settings_of_{made_up(1, i + 9)} the password is secret: the door") for i in range(40)]
    docs = documents(spark, [(i, f"{made_up(20, i)} {a}{s}{b} {made_up(9, i)}") for i, a, s, b in planted] + harmless)
    found = {(r.doc_id, r.secret) for r in secrets.secrets(docs).collect()}
    assert found == {(i, s) for i, _, s, _ in planted}


def test_secrets_learn_from_each_finding_once(spark):
    # Made-up findings: one is repeated more often than the sample has room.
    rows = [("same", 40.0, 0.9, 1.0)] * 300 + [(f"k{i}", 12.0 + i, 0.5, 1.0) for i in range(20)] + [(f"n{i}", 12.0 + i, 0.0, 0.0) for i in range(20)]
    other = [f for f in secrets.FEATURES if f not in ("length", "changes")]
    found = spark.createDataFrame(rows, "candidate string, length double, changes double, label double").selectExpr("*", *(f"0D AS {f}" for f in other))
    assert secrets.fit(found, 40).summary.predictions.count() == 40
    assert secrets.fit(found, 40).summary.predictions.where("length = 40").count() <= 1


def test_language_model_prefers_what_it_has_seen(spark):
    usual = "the cat sat on the mat and the dog lay by the door "
    docs = documents(spark, [(100 + i, usual * 40) for i in range(30)] + ODD + [(900, " ".join(random.Random(1).sample((usual * 9).split(), 100)))])
    got = language_model.scores(docs, language_model.fit(docs)).collect()
    mean = {r.doc_id: r.mean_log_likelihood for r in got}
    assert len(got) == 31 + len(ODD) and mean[100] > mean[900] and mean[1] is None
    assert language_model.scores(docs.limit(0), language_model.fit(docs.limit(0))).count() == 0


def test_language_model_scores_every_word(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 90)
    text = made_up(3000, 1)
    docs = documents(spark, [(i, text) for i in range(3)] + ODD)
    model = language_model.fit(docs)
    words = text.split()
    seen = max(words[2000:], key=len)
    other = text.replace(seen, "zzz" + seen[-2:])
    got = {r.doc_id: r for r in language_model.scores(documents(spark, [(1, text), (2, other), (2, other), (3, text.upper())]), model).collect()}
    n = words.count(seen)
    count = {r.word: r.n for r in model.counts.collect()}
    assert sum(count.values()) == sum(len((t or "").encode().split()) for _, t in [(0, text)] * 3 + ODD)
    assert got[1].log_likelihood - got[2].log_likelihood == pytest.approx(n * np.log(3 * n + 1))
    assert got[3].log_likelihood == pytest.approx(got[1].log_likelihood)


def test_license_notices(spark):
    texts = [(i * 10 + k, f"{made_up(40 + i, i)} {notice} {made_up(30, k)}") for i, (_, notices) in enumerate(licenses.NOTICES.items()) for k, notice in enumerate(notices)]
    expected = {(i * 10 + k, name) for i, (name, notices) in enumerate(licenses.NOTICES.items()) for k in range(len(notices))}
    got = {(r.doc_id, r.license) for r in licenses.license_notices(documents(spark, texts + [(None, None), (800, ""), (801, "MIT")])).collect()}
    assert got == expected


def test_license_notices_whatever_their_hashes(spark):
    notice = "Licensed under CC0 1.0."
    docs = documents(spark, [(i, f"{made_up(40 + i % 9, i)} {notice} {made_up(30, 500 + i)}") for i in range(300)])
    assert licenses.license_notices(docs, {"CC0-1.0": [notice]}).count() >= 299
