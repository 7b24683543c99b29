"""Generate a small dataset with a high density of edge cases.

Values are sampled from small pools, so key collisions, duplicates and nulls are common. One skewed
ID accounts for about a third of all rows. All names, texts and malformed files are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from layerflow.schemas import INPUT_SCHEMAS, LABELS
from tests.frames import create_arrow_table

SKEWED_ID = "f" * 40
IDS = [f"{i:040x}" for i in range(24)]
IDS += ["", "F" * 40, SKEWED_ID + "\n", "\N{FULLWIDTH TILDE}", "\N{OPEN BOOK}"]
CYRILLIC = "\u0418\u0440\u0430"
NAMES = [
    "Ana",
    " ana\t",
    "Ana Bel",
    "Ana-Bel",
    "bel bel",
    "Mr. Ko",
    "Ko",
    "Stra\xdfe",
    "O`Neil",
    "Text",
    "Id",
    CYRILLIC,
    "Ko\u200b",
    "",
    "--",
    "7",
]
WORDS = [
    "Ana",
    "bel",
    "BEL",
    "ko",
    "Mr.",
    "STRASSE",
    "o'neil",
    "Anabel",
    "text",
    "7",
    CYRILLIC,
]
PADDING = ["", "", "", " ", "\n", "\xa0\t", "\u3000", "\x1c", "\u200b"]
MALFORMED_JSON = [
    "",
    "{",
    '{"id": "a", "text": "cut',
    "[]",
    "null",
    '{"text": "a"} x',
    "{}{}",
    "{}",
]

# The readings span a month boundary and the start of daylight saving time in New York.
START_TIMES = [
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 9, 20),
    datetime(2024, 3, 24),
]
LOAD_TIMES = [
    datetime(2024, 1, 1),
    datetime(2024, 2, 15, 2),
    datetime(2024, 3, 10, 2, 30),
]


def write_edge_case_data(folder: Path, seed: int) -> str:
    """Write all input tables to ``folder`` and return its path."""
    generator = _InputDataGenerator(seed)
    for name, schema in INPUT_SCHEMAS.items():
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        pq.write_table(create_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


class _InputDataGenerator(random.Random):
    """Seeded row generator with one method per input table."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self._texts = [
            " ".join(self.choices(WORDS, k=self.randrange(7))) for _ in range(45)
        ]
        self._readings = [self._reading() for _ in range(500)]

    def readership(self):
        return [
            (*self.choice(self._readings), self._maybe(self.randrange(2)))
            for _ in range(900)
        ]

    def read_loads(self):
        run_ids = [-1, 2, 3, 7]
        return [
            (self.choice(run_ids), *row, *self._audit())
            for row in 2 * self.readership()
        ]

    def text_loads(self):
        id_text_pairs = [
            (self._maybe(self._id()), self._maybe(self._text())) for _ in range(60)
        ]
        run_ids = [0, 2, 3, 5]
        return [
            (self.choice(run_ids), *self.choice(id_text_pairs), *self._audit())
            for _ in range(150)
        ]

    def entity_loads(self):
        run_ids = [2, 3, 4, 4]
        names = [self._maybe(self.choice(NAMES)) for _ in range(60)]
        return [(self.choice(run_ids), name, *self._audit()) for name in names]

    def landing_files(self):
        documents = [
            self._json(id=self.choice([*IDS, "new", "newer"])) for _ in range(50)
        ]
        entity_lists = [
            "",
            "\n",
            "\ufeffAna\r\n\r\nKo",
            "Ana\rBel \n\n",
            "a\u2028b\x85c\x0bd\r",
        ]
        paths = [f"texts/{i} a+b%20.json" for i in range(len(documents))]
        paths += [f"entities/{i}.txt" for i in range(len(entity_lists))]
        paths += ["texts/a.JSON", "texts/a.json.tmp"]
        contents = [*documents, *entity_lists, documents[0], documents[1]]
        return [
            (path, body, self.choice(LOAD_TIMES)) for path, body in zip(paths, contents)
        ]

    def text_store(self):
        return [self._stored(text_id) for text_id in [SKEWED_ID, *self.sample(IDS, 20)]]

    def scored_texts(self):
        rows = [
            (self.choice([0, 4, 5]), *self._stored(self._maybe(self._id())))
            for _ in range(90)
        ]
        return rows + rows[:20]

    def text_changes(self):
        actions = ["INSERT", "INSERT", "DELETE", "DELETE", "insert"]
        change_keys = {
            (self.randrange(5), self._id(), self.choice(actions)) for _ in range(160)
        }
        rows = [
            (
                batch_id,
                *self._stored(text_id),
                action,
                self.random() < 0.6,
                self.choice(LOAD_TIMES),
            )
            for batch_id, text_id, action in sorted(change_keys)
        ]
        return rows + self.sample(rows, 20)

    def dim_text(self):
        start_times = LOAD_TIMES + [
            reading[0] for reading in self._readings[:9] if reading[0]
        ]
        flags = [True, False, False, None]
        return [
            (
                sk,
                self._id(),
                self._maybe(self.choice(self._texts[:2])),
                self.choice(LABELS[:2]),
            )
            + (self.choice(start_times), self.choice(flags))
            for sk in self.sample(range(1, 500), 80)
        ]

    def model_weights(self):
        tokens = ["ANA", "BEL", "KO", "STRASSE", "7", "\u0418\u0420\u0410", "text"]
        weight_keys = [
            (version, t, index)
            for version in (1, 4, 6)
            for t in tokens
            for index in range(3)
        ]
        return [
            (*key, self.randint(-2, 2)) for key in weight_keys if self.random() < 0.8
        ]

    def training_texts(self):
        labels = [*LABELS, *LABELS, None, "", "GOT"]
        return [(i, self._maybe(self._text()), self.choice(labels)) for i in range(80)]

    def predict_requests(self):
        rows = [
            (i, self.choice(LOAD_TIMES), self._maybe(self._json())) for i in range(50)
        ]
        return rows + 25 * rows[:1]

    def _maybe(self, value):
        return None if self.random() < 0.07 else value

    def _id(self):
        return SKEWED_ID if self.random() < 0.35 else self.choice(IDS)

    def _text(self):
        return self.choice(PADDING) + self.choice(self._texts) + self.choice(PADDING)

    def _audit(self):
        return self.choice(LOAD_TIMES), self.choice(
            ["a", f"in/{SKEWED_ID}.json", ".json"]
        )

    def _stored(self, text_id):
        return (
            text_id,
            self._maybe(self._text()),
            *self._audit(),
            self._maybe(self.choice(LABELS)),
        )

    def _reading(self):
        offset = timedelta(microseconds=self.choice([0, 0, 0, 1, 3_599_999_999]))
        event_time = (
            self.choice(START_TIMES) + timedelta(hours=self.randrange(30)) + offset
        )
        typical_counts = [-1, 0, 1, 1, 2, 2, 3, 3, 4, 5, 40]
        reader_count = self.choice(typical_counts) if self.random() < 0.99 else 2**40
        return (
            self._maybe(event_time),
            self._maybe(reader_count),
            self._maybe(self._id()),
        )

    def _json(self, **fields):
        if self.random() < 0.25:
            return self.choice(MALFORMED_JSON)
        text = self._text() if self.random() < 0.85 else self.choice([None, 7, ["a"]])
        return json.dumps({"meta": {"text": "x"}, **fields, "text": text}, indent=2)
