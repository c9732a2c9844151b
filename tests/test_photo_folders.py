"""Tests for reading photo folders. All files, including the corrupt ones, are synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from eyescreen.models.serving import IMAGE, IMAGE_TEXT
from eyescreen.operators import photos as measures
from eyescreen.plans.photos import saved_models, scan_camera_folder, scan_png_folder
from eyescreen.plans.prediction import classify_camera_photos, classify_folder
from eyescreen.sources.photo_folder import read_image_folder
from tests.awkward_tables import fixed_tables, photo_files
from tests.helpers import (
    collect_by_key,
    executed_plan,
    table_rows,
    write_files,
    write_tables,
)
from tests.jpeg_files import solid_colour_jpeg, make_jpeg_with_expected_pixels


@pytest.fixture(scope="module")
def png_files():
    path_templates = [
        "{}.png",
        "a b/{} é%20+.jpg",
        "a b/deeper/site=1/{}",
        "c/[{}].PNG",
    ]
    path_templates += ["_DSC000{}.JPG", "_batch/c{}.jpg", ".b{}.jpg", "scan 08:0{}.png"]
    contents = [content for content, _ in photo_files()] + [b""] * len(path_templates)
    return {
        path_templates[i % len(path_templates)].format(i): content
        for i, content in enumerate(contents)
    }


@pytest.fixture(scope="module")
def png_folder(tmp_path_factory, png_files):
    metadata_files = {".DS_Store": b"x", "_SUCCESS": b""}
    return write_files(
        tmp_path_factory.mktemp("photos") / "my [photos]", png_files | metadata_files
    )


def scan_in_the_jvm(spark, folder):
    return measures.inspect_photos(
        read_image_folder(spark, folder), measures.size(), measures.raster()
    )


@pytest.mark.parametrize("scan", [scan_png_folder, scan_in_the_jvm])
def test_every_file_is_decoded_or_flagged_unreadable(
    spark, png_folder, png_files, pixels_of, scan
):
    rows = collect_by_key(scan(spark, png_folder), "path")
    assert rows.keys() == png_files.keys()
    for path, content in png_files.items():
        pixels = pixels_of.get(content)
        expected = (
            ("unreadable", None, None, None)
            if pixels is None
            else ("ok", *pixels.shape[:2], pixels.tobytes())
        )
        assert rows[path][1:] == expected


def test_both_decoders_agree_on_the_sample_archive(spark, sample_dir, tmp_path):
    files = {
        f"{row['image_id']}.png": row["file_bytes"]
        for row in table_rows(sample_dir, "fundus_images")
    }
    folder = write_files(tmp_path, files)
    assert collect_by_key(scan_png_folder(spark, folder), "path") == collect_by_key(
        scan_in_the_jvm(spark, folder), "path"
    )


def test_camera_scan_decodes_jpegs_and_flags_corrupt_files(spark, tmp_path, any_size):
    red_jpeg = solid_colour_jpeg(3, 5, 100, 90, 200)
    files = {
        "grey.png": solid_colour_jpeg(8, 2, 77),
        "red.jpg": red_jpeg,
        "with trailer.jpg": red_jpeg + b"\0" * 40,
        "no end.jpg": red_jpeg[:-3],
        "no scan.jpg": red_jpeg[:60],
        "page.jpg": b"<html>",
        "empty.jpg": b"",
        "_DSC1.JPG": red_jpeg,
        "whole thumbnail.jpg": red_jpeg[:2]
        + b"\xff\xe1\0"
        + bytes([len(red_jpeg) + 2])
        + red_jpeg
        + red_jpeg[2:-3],
    }
    scanned_df = scan_camera_folder(spark, write_files(tmp_path, files))
    assert collect_by_key(scanned_df, "path")["grey.png"].pixels == bytes([77]) * (
        8 * 2 * 3
    )
    assert "Exchange hashpartitioning" not in executed_plan(
        scanned_df
    ) and "RoundRobin" not in executed_plan(scanned_df)
    histograms = collect_by_key(
        measures.extract_photo_features(scanned_df, measures.colour_histogram()), "path"
    )
    assert (
        len(histograms) == 4
        and histograms["grey.png"].colour == [0, 0, 1, 0, 0, 0, 0, 0] * 3
    )

    rows = collect_by_key(scanned_df.drop("pixels"), "path")
    assert rows.pop("grey.png")[1:] == ("ok", 8, 2, 77, 77, 77)
    for name in ("red.jpg", "with trailer.jpg", "_DSC1.JPG"):
        assert rows.pop(name)[1:] == pytest.approx(
            ("ok", 3, 5, 32.7, 61.7, 200.9), abs=1
        )
    assert len(rows) == 5 and {row[1:] for row in rows.values()} == {
        ("unreadable", *[None] * 5)
    }


def test_png_scan_shuffles_only_file_paths(spark, png_folder):
    assert executed_plan(scan_png_folder(spark, png_folder)).count("Exchange") == 1


def test_patterned_jpeg_predictions_match_between_folder_and_table(
    spark, tmp_path, plain_models
):
    jpegs = [
        make_jpeg_with_expected_pixels(seed, *shape)
        for seed, shape in enumerate([(40, 56, 3), (33, 21, 3), (24, 30, 1)])
    ]
    contents = [content for content, _ in jpegs] + [
        jpegs[0][0][:-40],
        b"",
        None,
        b"<html>",
    ]
    rows = [
        {"photo_id": i - 1, "file_name": "same", "file_bytes": file_bytes}
        for i, file_bytes in enumerate(contents)
    ]
    data_dir = write_tables(tmp_path / "data", camera_photos=rows, **fixed_tables())
    folder = write_files(
        tmp_path / "photos", {str(row["photo_id"]): row["file_bytes"] for row in rows}
    )
    scanned = collect_by_key(scan_camera_folder(spark, folder), "path")
    from_folder = collect_by_key(
        classify_folder(
            spark, folder, saved_models(spark, data_dir), f"{tmp_path}/out"
        ),
        "path",
    )
    from_table = collect_by_key(classify_camera_photos(spark, data_dir), "photo_id")
    assert {int(path): ("same", *row[1:]) for path, row in from_folder.items()} == {
        photo_id: row[1:] for photo_id, row in from_table.items()
    }
    assert [from_table[row["photo_id"]].status for row in rows] == ["ok"] * 3 + [
        "unreadable"
    ] * 4
    for photo_id, (_, expected_pixels) in enumerate(jpegs, start=-1):
        decoded = np.frombuffer(scanned[str(photo_id)].pixels, np.uint8).reshape(
            expected_pixels.shape
        )
        assert (
            expected_pixels.std() > 20 and np.abs(decoded - expected_pixels).max() <= 3
        )
        assert_allclose(
            scanned[str(photo_id)][-3:], expected_pixels.mean(axis=(0, 1)), atol=0.5
        )
        expected = plain_models.classify("image", plain_models.features(decoded))
        assert from_table[photo_id][3:5] == expected[:2]
        assert_allclose(from_table[photo_id].probabilities, expected[2], atol=1e-9)


@pytest.mark.parametrize("scan", [scan_png_folder, scan_camera_folder])
def test_empty_folder_returns_no_rows(spark, tmp_path, scan):
    assert scan(spark, str(tmp_path)).collect() == []


def test_classify_folder_overwrites_output_table(
    spark, awkward_dir, png_folder, png_files, features_of, plain_models, tmp_path
):
    models = saved_models(spark, awkward_dir)
    for png_only in (True, False):
        rows = collect_by_key(
            classify_folder(
                spark, png_folder, models, str(tmp_path), png_only=png_only
            ),
            "path",
        )
        assert rows.keys() == png_files.keys()
        for path, content in png_files.items():
            if content in features_of:
                class_index, class_name, probabilities = plain_models.classify(
                    "image", features_of[content]
                )
                assert rows[path][1:4] == ("ok", class_index, class_name)
                assert_allclose(rows[path].probabilities, probabilities, atol=1e-11)
            else:
                assert rows[path][1:] == ("unreadable", None, None, None)


def test_classifier_dimension_mismatch_raises_before_any_write(
    spark, awkward_dir, png_folder, tmp_path
):
    models = saved_models(spark, awkward_dir)
    mismatched_models = replace(
        models, classifiers={IMAGE: models.classifiers[IMAGE_TEXT]}
    )
    with pytest.raises(
        ValueError, match="takes 2098 values, but the features have 2082"
    ):
        classify_folder(spark, png_folder, mismatched_models, str(tmp_path))
    assert not any(tmp_path.iterdir())
