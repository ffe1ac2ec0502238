"""Lines that repeat an earlier one against brute force, and token ids of odd words. All texts are made up for the tests."""

import os
import random

from clickstream.llm import line_dedup, packing
from tokenizers import Tokenizer


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_lines_one_word_apart_equal_brute_force(spark):
    """Reordered lines have the same words but are no repeats, and don't hide one."""
    chance = random.Random(2)
    known = [[f"w{chance.randrange(30)}" for _ in range(12)] for _ in range(8)]
    lines = [" ".join(known[0])]
    for _ in range(150):
        words = list(chance.choice(known))
        place, kind = chance.randrange(12), chance.randrange(5)
        if kind == 0:
            words[place] = f"x{chance.randrange(99)}"
        elif kind == 1:
            words.insert(place, f"x{chance.randrange(99)}")
        elif kind == 2:
            del words[place]
        elif kind == 3:
            chance.shuffle(words)
        lines.append(" ".join(words))
    twelve = [f"v{i}" for i in range(12)]
    lines += [" ".join([*reversed(twelve)]), " ".join(twelve), " ".join([*twelve[:7], "more", *twelve[7:]]), "漢字の行", "漢字の行"]
    docs = spark.createDataFrame([(i, line, 0) for i, line in enumerate(lines)], "doc_id long, text string, line_nos int")
    kept = {r.doc_id for r in line_dedup.without_repeated_lines(docs).collect()}
    expected = {
        i
        for i, line in enumerate(lines)
        if line not in lines[:i]
        and not any(len(e.split(" ")) >= 10 and len(line.split(" ")) >= 10 and one_edit_apart(line.split(" "), e.split(" ")) for e in lines[:i])
    }
    assert kept == expected


def test_documents_that_lose_all_they_say_are_dropped(spark):
    rows = [(1, "said once"), (2, "\nsaid once\n\t\n"), (3, "\n"), (4, None)]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, "said once"), (3, "\n"), (4, None)]


def test_ids_of_odd_words_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, ids = Tokenizer.from_file(path), packing.WordIds(path)
    chance = random.Random(4)
    letters = "aBzİIıßÉéǅÅ漢Ωσς'-.,1é한"
    words = ["EKONOMİ.", "EKONOMİ", "x" * 5000 + "."] + ["".join(chance.choices(letters, k=chance.randint(1, 7))) + chance.choice(["", ".", ","]) for _ in range(4000)]
    for word in words:
        assert ids.of_text(word) == b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(word, add_special_tokens=False).ids), word
