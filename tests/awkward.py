"""Small test tables covering edge cases. All texts and malformed values are synthetic."""

import random
from datetime import datetime, timedelta, timezone

START = datetime(2024, 9, 1, 23, 30, tzinfo=timezone.utc)

TEXTS = [
    None,
    "",
    "  \t\n",
    "NA",
    "?!",
    "We need water, now",
    "WATER we NEED now",
    'Road closed.\r\nSend food, tents\rand "blankets" \\',
    "See http://a.io/x?y=1, now http://a.io https://b.io/~u#f HTTP://C.IO xhttp://d.io http://",
    "We cannot go, gonna wanna; cannots uncannot lemme",
    "Route fermée cafe\u0301 Straße ВОДА ミロ ｗater ٣٤ x² snake_case 🚨 𝒜𝒷 ﬁ",
    "unk unk UNK the children ran; Tents tents leaves saws",
    "no\u00a0break\u200bspace\u2003wide\u0085next\u001ffield",
    "water " * 400 + "food",
    "zero twin_a twin food",
    ' "quoted" , ',
]

MESSAGES = [
    *[(i + 10, text, None, "direct") for i, text in enumerate(TEXTS)],
    *[(1, "We need water, now", None, "direct")] * 5,
    (1, "We need water, now", "", "direct"),
    (1, "A forward of water news", "Nou bezwen dlo", "News"),
    (2, "Road closed", "Route fermée", "news"),
    (3, "Bad label", None, "radio"),
    (4, "No label row", None, "social "),
    (5, "Send food", None, "id"),
    (6, "No genre food", None, ""),
    (6, None, None, "only.null `texts`"),
    (7, "water and food", None, "water"),
    (2**40, "far road", None, None),
    (-3, "negative id road", None, "news"),
    (None, "No id water", None, "news"),
    (None, "No id water", None, "news"),
    (None, None, None, None),
]

CATEGORIES = [
    (-9, None),
    (-9, ""),
    (-3, "water-0;food-0;;urgent_24h-1;water;never-0"),
    *[
        (i + 10, f"water-{i % 2};food-{int(i % 3 == 0)};urgent_24h-1;never-0")
        for i in range(len(TEXTS))
    ],
    *[(1, "water-1;food-0;urgent_24h-1;never-0")] * 3,
    (2, "never-0;extra-7;urgent_24h-1;food-0;water-0;"),
    (3, "water-2;food-0;urgent_24h-1;never-0"),
    (3, "water-01;food-99999999999;urgent_24h-1;never-0"),
    (3, "water-x;food-;urgent_24h;never-0"),
    (3, "water-1;food-0;food-0;never-0"),
    (3, "water-1; food-0;urgent_24h-1;never-0"),
    (3, "water-1;food--1;urgent_24h-1;never-0\n"),
    (3, "Water-1;food-1-1;urgent_24h-٣;never-+1"),
    (5, "water-0;food-1;urgent_24h-1;never-0"),
    (5, "water-1;food-1;urgent_24h-1;never-0"),
    (6, "water-0;food-1;urgent_24h-1;never-0"),
    (7, "water-1;food-1;urgent_24h-1;never-0"),
    (9, "water-1;food-1;urgent_24h-0;never-0"),
    (2**40, "water-0;food-0;urgent_24h-1;never-0"),
    (None, "water-1;food-1;urgent_24h-1;never-0"),
]

_FILES = [
    (
        "categories",
        "id,categories\n100,water-1;food-0;urgent_24h-1;never-0\n4,water-0;food-0;urgent_24h-1;never-0",
    ),
    (
        "messages",
        'id,message,original,genre\n100,"two\nlines, ""quoted""",,direct\n101, NA ,"",a\\\n',
    ),
    (
        "messages",
        '\ufeff\r\n"id",message,original,genre\r\n\r\n102,"cr\r\n\r\nlf",x,"news"\r\n007,"""",,\n',
    ),
    (
        "messages",
        'id,message,original,genre\n1,a,b\n1,a,b,c,d\n,a,b,c\n+1,a,b,c\n 1,a,b,c\n \n""\n#x\n,,,\n',
    ),
    (
        "messages",
        "103,no header,,\n1234567890123456789,long id,,\n123456789012345678,just fits,,\n",
    ),
    ("messages", ""),
    ("messages", ""),
    (
        "messages",
        'id,message,original,genre\n1,"We need water, now",,direct\n1,another text,,direct\n',
    ),
    ("categories", ""),
    ("categories", "\ufeffid,categories"),
    (
        "categories",
        'id,categories\n101,water-2;food-0;urgent_24h-1;never-0\n101,\n102,x,y\n"1\n",z\n',
    ),
    (
        "categories",
        "id,labels\n102,never-0;water-0;food-1;urgent_24h-1\n1,water-0;food-0;urgent_24h-1;never-0\n",
    ),
    (
        "messages",
        'id,message,original,genre\n100,"two\nlines, ""quoted""",,direct\n101, NA ,"",a\\\n',
    ),
    ("Messages", "id,message,original,genre\n104,another kind,,\n"),
]
DELIVERED_FILES = [
    (50 - i, kind, START + timedelta(days=i), text)
    for i, (kind, text) in enumerate(_FILES)
]

_REQUESTS = [
    (i, START + timedelta(hours=7 * i), text)
    for i, text in enumerate([*TEXTS, "unheard unheard words", "words"])
]
REQUESTS = _REQUESTS + _REQUESTS[::3]

_PREDICTIONS = [
    (1, 1, "a", START, ["water", "urgent_24h"]),
    (2, 1, "a", START, ["food", "food", None, "unheard"]),
    (3, 1, "a", START - timedelta(days=3), ["water"]),
    (4, 1, "a", START + timedelta(hours=1), None),
    (5, 5, "a", START + timedelta(minutes=29, seconds=59), ["urgent_24h", "food"]),
    (6, 5, "B", START + timedelta(minutes=30), []),
    (7, None, "B", START, ["water"]),
    (8, 4, "no pairs", START, ["water"]),
    (9, 6, "B", START + timedelta(hours=1), ["Water", "never", None]),
]
PREDICTION_LOG = _PREDICTIONS + _PREDICTIONS[::2]


def _random_vector(word):
    rng = random.Random(word)
    return [rng.uniform(-1, 1) for _ in range(100)]


WORD_VECTORS = [
    *[
        (word, _random_vector(word))
        for word in "unk water food road need we the tents now closed send go é".split()
    ],
    *[(word, _random_vector("twin")) for word in ("twin", "a", "b")],
    ("zero", [0.0] * 100),
    ("tiny", [1e-20] * 100),
]

SIMILARITY_QUERIES = [
    (1, ["water"], None, None),
    (2, ["water", "water", "food"], ["road"], 3),
    (3, None, ["water"], 2**31 - 1),
    (4, [], None, 5),
    (5, ["water", None], [], 5),
    (6, ["Water"], [], 5),
    (7, ["water"], ["water"], 4),
    (8, ["zero", "tiny"], None, 2),
    (9, ["twin"], None, 1),
    (10, ["unk"], None, 0),
    (11, ["food"], None, -1),
]

LEMMA_LEXICON = [
    ("children", "n", "child"),
    ("tents", "n", "tent"),
    ("leaves", "n", "leaf"),
    ("leaves", "v", "leave"),
    ("saws", "n", "saw"),
    ("saw", "v", "see"),
    ("see", "n", "never reached"),
    ("ran", "v", "run"),
    ("blankets", "n", " Warm Blanket "),
    ("closed", "s", "the"),
    ("water", "x", "ignored"),
]

TABLES = {
    "messages": MESSAGES,
    "categories": CATEGORIES,
    "delivered_files": DELIVERED_FILES,
    "requests": REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "word_vectors": WORD_VECTORS,
    "similarity_queries": SIMILARITY_QUERIES,
    "lemma_lexicon": LEMMA_LEXICON,
    "stop_words": [
        (word,) for word in ("the", "and", "we", "not", "this", "Now", " go")
    ],
}
