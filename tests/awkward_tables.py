"""Small input tables made up mostly of edge cases.

All data is synthetic: patients, findings, verification codes, corrupt files and model weights.
"""

import csv
import io
import random
from datetime import datetime, timedelta

import numpy as np

from eyescreen.diagnoses import FLAG_COLUMNS, LETTERS, SERVING_CLASSES
from tests.helpers import encode_png

CODES = ["AAA-1111", "BBB-2222"]
HEADER = (
    "ID,Patient Age,Patient Sex,Left_Fundus,Right_Fundus,Left Diagnostic Keywords,Right Diagnostic Keywords,"
    "N,D,G,C,A,H,M,O,Diagnostic Label"
)
HOT_PATIENT = 999_999_999

_AGES = [
    None,
    "",
    " 69 ",
    "69.5",
    "-0.5",
    ".5",
    "7.",
    "+7",
    "-3",
    "150",
    "1e2",
    "58 years",
    "６２",
    "\t41\n",
    ".",
]
_AGES += [
    "99999999999",
    "20.99999999999999999999",
    *map(str, range(0, 100, 3)),
    "20",
    "21",
    "80",
    "81",
]
_SEXES = (
    ["Male"] * 6
    + ["Female"] * 6
    + [None, "", "male", " FEMALE ", "F", 'a"b\\c', "\uff2d", "\U0001f441"]
)
_FLAG_VALUES = ["0"] * 50 + ["1"] * 25 + [None, "", "1.0", " 0", "2", "-1", "yes"]
_LABELS = [*LETTERS, *LETTERS, " c ", "d", None, "", "?", "N\t"]
_LABEL_VECTORS = [
    "[0,1,0,0,0,0,0,0]",
    "[1, 0, 0, 0, 0, 0, 0, 0]",
    "[0,0,0,0,0,0,0,1]",
    "[0,0,0,1,0,0,0]",
    "[0,1",
    None,
    "",
]
_LABEL_VECTORS += ["[1,1,0,0,0,0,0,0]", "[0,0,0,0,0,0,0,0]", "[0,1,0,0,0,0,0,0]\n"]
_EYES = ["left"] * 5 + ["right"] * 5 + [None, "LEFT", "both"]
_FINDINGS = [
    None,
    "",
    " ",
    "\u00a0\u3000",
    "???",
    "null",
    "healthy retina",
    "Healthy   Retina , healthy retina,,",
    "glaucoma suspect\uff0ccupping",
    "GLAUCOMA",
    "pseudoglaucoma",
    "wet macular-degeneration",
    "degeneration macular",
    "dry macular degeneration, drusen",
    "retinopathy, cataract, cataract",
    'marked "recheck" \\ later',
    "café spot of 250 µm\uff0c待复查",
    "scar " * 1500 + "drusen",
]
_NOTES = [
    *_FINDINGS,
    " padded ",
    "two\nlines",
    "cr\rand\r\ncrlf",
    '"',
    "\\",
    '\\"',
    "#1",
    "\n",
    "a\tb",
]
_UPLOAD_NAMES = ["image.png"] * 4 + [
    "Image.PNG",
    None,
    "",
    " ",
    "眼底",
    "眼底.png",
    "../my scan (7).png",
]
_UPLOAD_NAMES += [
    "rétine côté.png",
    "ｅｙｅ ﬁle①.png",
    "größe\u00a0neu.png",
    "C:\\photos\\a.png",
]
_UPLOAD_NAMES += ["scan\t 2 / final.png", "x" * 300, "a 眼 b"]
# Some of these timestamps fall in the spring DST gap of the test session's time zone.
_TIMES = [
    datetime(2025, 3, 9, 1, 59, 59, 999_999) + timedelta(minutes=25 * i, microseconds=i)
    for i in range(6)
]


def photo_files():
    """Return (file bytes, BGR pixels) pairs. The pixels are None for unreadable files."""
    rng = np.random.default_rng(7)
    files = []
    for shape in [
        (1, 1, 3),
        (3, 5, 3),
        (9, 7, 1),
        (8, 8, 4),
        (12, 10, 3),
        (1, 6, 3),
        (6, 1, 1),
        (50, 61, 3),
    ]:
        for filters in [(0,), (1,), (2,), (4, 3, 2, 1, 0)]:
            samples = rng.integers(0, rng.integers(8, 257, shape[2]), shape)
            pixels = samples[..., [0, 0, 0] if shape[2] == 1 else [2, 1, 0]].astype(
                np.uint8
            )
            files.append((encode_png(samples, filters), pixels))
    files.append((encode_png(np.zeros((4, 4, 3))), np.zeros((4, 4, 3), np.uint8)))
    valid_png = files[16][0]
    return files + [
        (corrupt, None)
        for corrupt in [
            None,
            b"",
            b"<html>",
            valid_png[: len(valid_png) // 2],
            valid_png[:-12],
        ]
    ]


def fixed_tables():
    rng = np.random.default_rng(11)

    def make_layer(name, input_width, units, **extra_fields):
        weights = rng.normal(0, input_width**-0.5, input_width * units).tolist()
        biases = rng.normal(0, 0.1, units).tolist()
        return {
            "model_name": name,
            "input_width": input_width,
            "weights": weights,
            "biases": biases,
            **extra_fields,
        }

    scaler = {
        "scaler_offsets": rng.random(2048).tolist(),
        "scaler_scales": (0.5 + rng.random(2048)).tolist(),
    }
    backbone = make_layer("backbone", 48, 2048, **scaler)
    # A dead ReLU unit produces a constant feature.
    backbone["biases"][5] = -1000.0
    words = [
        "healthy",
        "retina",
        "glaucoma",
        "cataract",
        "drusen",
        "scar",
        "café",
        "待复查",
    ]
    return {
        "verification_codes": [{"verification_code": code} for code in CODES],
        "word_vectors": [
            {"token": word, "word_vector": rng.normal(size=16).tolist()}
            for word in words
        ],
        "saved_models": [
            backbone,
            make_layer("image", 2082, 6, class_names=list(reversed(SERVING_CLASSES))),
            make_layer("image_text", 2098, 6, class_names=list(SERVING_CLASSES)),
            make_layer(
                "pixel",
                2082,
                6,
                class_names=[*SERVING_CLASSES[2:], *SERVING_CLASSES[:2]],
            ),
        ],
    }


def _make_exams(rng):
    rows = []
    for exam_id in rng.sample(range(-50, 5000), 600):
        patient_id = rng.choice([HOT_PATIENT] * 50 + [None] * 4 + list(range(-6, 90)))
        rows.append(
            {
                "exam_id": exam_id,
                "patient_id": patient_id,
                "patient_age": rng.choice(_AGES),
                "patient_sex": rng.choice(_SEXES),
                "left_fundus": rng.choice(
                    [f"{patient_id}_left.png"] * 8
                    + [None, "", f"{patient_id}_LEFT.PNG"]
                ),
                "right_fundus": f"{patient_id}_right.png",
                "left_keywords": rng.choice(_FINDINGS),
                "right_keywords": rng.choice(_NOTES),
                **{flag: rng.choice(_FLAG_VALUES) for flag in FLAG_COLUMNS},
                "diagnostic_label": rng.choice(_LABELS),
                "label_vector": rng.choice(_LABEL_VECTORS),
                "eye": rng.choice(_EYES),
            }
        )
    return rows


def _make_exam_files(rng):
    def make_csv_line():
        patient_id = rng.choice(
            [str(HOT_PATIENT)] * 9
            + ["", "pending", "007", " 8", "9" * 19, *range(80, 100)]
        )
        age = rng.choice([age for age in _AGES if age and "\n" not in age] + [""])
        fields = [
            patient_id,
            age,
            rng.choice(_SEXES),
            "l.png",
            " r.png ",
            *rng.choices(_FINDINGS, k=2),
        ]
        fields += [*rng.choices(_FLAG_VALUES, k=8), rng.choice(_LABELS), "surplus", ""]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        )
        writer.writerow(fields[: rng.choice([16] * 12 + [0, 3, 15, 17, 18])])
        return buffer.getvalue()

    csv_texts = [None, "", HEADER, HEADER + "\r\n"]
    for newline in ["\n", "\r\n"] * 4:
        csv_texts.append(
            newline.join([HEADER, *(make_csv_line() for _ in range(30))])
            + rng.choice(["", newline])
        )
    csv_texts.append(csv_texts[-1])
    return [
        {
            "file_id": file_id,
            "file_name": "site.csv",
            "exported_at": rng.choice(_TIMES[:3]),
            "csv_text": text,
        }
        for file_id, text in enumerate(csv_texts, start=-1)
    ]


def _make_fundus_images(rng, files):
    names = [
        f"{patient_id}_{eye}.png"
        for patient_id in range(-6, 45)
        for eye in ("left", "right")
    ]
    names += [f"{HOT_PATIENT}_left.png"] * 50 + [
        "",
        "unused.png",
        "_hidden/../a b%20:é.png",
    ]
    return [
        {
            "image_id": image_id,
            "folder_name": rng.choice(["training", "testing"]),
            "file_name": name,
            "modified_at": rng.choice(_TIMES),
            "file_bytes": files[image_id % len(files)],
        }
        for image_id, name in enumerate(rng.sample(names + names[:30], len(names) + 30))
    ]


def _make_submissions(rng, files):
    rows = []
    for submission_id in range(90):
        row = {
            "submission_id": submission_id,
            "submitted_at": rng.choice(_TIMES),
            "patient_age": rng.choice(_AGES[:20]),
            "verification_code": rng.choice(
                CODES * 5 + [None, "", "aaa-1111", "AAA-1111 "]
            ),
        }
        for eye in ("left", "right"):
            row[f"{eye}_upload_name"] = rng.choice(_UPLOAD_NAMES)
            row[f"{eye}_upload_bytes"] = rng.choice(files)
            row[f"{eye}_diagnosis"] = rng.choice(_FINDINGS)
            row[f"{eye}_notes"] = rng.choice(_NOTES)
        rows.append(row)
    return rows


def _make_requests(rng, files):
    return [
        {
            "request_id": request_id,
            "requested_at": rng.choice(_TIMES),
            "upload_name": rng.choice(
                [*_UPLOAD_NAMES, "left_20250309015959_image.png"]
            ),
            "upload_bytes": files[request_id % len(files)],
            "diagnostic_text": rng.choice([None, ""] * 6 + _FINDINGS),
            "eye": rng.choice(_EYES[3:]),
        }
        for request_id in range(80)
    ]


def _with_duplicates(rng, rows):
    all_rows = rows + rows[:10] + [rows[3]] * (len(rows) // 2)
    return rng.sample(all_rows, len(all_rows))


def build_tables():
    rng = random.Random(3)
    files = [content for content, _ in photo_files()]
    return {
        **fixed_tables(),
        "exams": _make_exams(rng),
        "exam_files": _make_exam_files(rng),
        "fundus_images": _make_fundus_images(rng, files),
        "submissions": _with_duplicates(rng, _make_submissions(rng, files)),
        "prediction_requests": _with_duplicates(rng, _make_requests(rng, files)),
    }
