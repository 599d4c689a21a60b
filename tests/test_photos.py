"""Tests for image feature vectors and similarity search, using synthetic images."""

import struct
import zlib
from urllib.parse import quote

import numpy as np
import pytest

from estatelake.operators.photos import image_vectors, search_by_image
from estatelake.sources.photos import scan_photos
from tests.support import make_df, collect_dicts, collect_sorted_tuples

PNG_COLOUR_TYPES = {1: 0, 3: 2, 4: 6}


def save_png(directory, url, pixels):
    height, width, channels = pixels.shape
    header = struct.pack(
        ">IIBBBBB", width, height, 8, PNG_COLOUR_TYPES[channels], 0, 0, 0
    )
    scanlines = b"".join(b"\0" + row.tobytes() for row in pixels.astype(np.uint8))
    chunks = [
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines), b"IEND")
    ]
    directory.mkdir(exist_ok=True)
    (directory / quote(url, safe="")).write_bytes(
        b"\x89PNG\r\n\x1a\n" + b"".join(chunks)
    )


def generate_image(seed, patch_size):
    """Generate a seeded grid of randomly coloured square patches, each `patch_size` pixels wide."""
    patches = np.random.default_rng(seed).integers(10, 245, (3, 5, 3))
    return patches.repeat(patch_size, axis=0).repeat(patch_size, axis=1)


def test_image_search_is_robust_to_resizing_and_noise(spark, tmp_path):
    urls = [f"https://img.example/p/{i}+a b.png" for i in range(20)]
    for i, url in enumerate(urls):
        save_png(tmp_path / "photos", url, generate_image(i, 20))
    noise = np.random.default_rng(0).integers(-8, 9, (21, 35, 3))
    save_png(tmp_path / "wish", "wish.png", generate_image(7, 7) + noise)
    history = [
        {"url": f"/{n}/", "img_list": [*urls[n : n + 2], None]} for n in range(19)
    ]

    result = search_by_image(
        scan_photos(spark, f"{tmp_path}/wish"),
        image_vectors(scan_photos(spark, f"{tmp_path}/photos")),
        make_df(spark, "listing_history", history * 2),
        k=3,
    )
    first, second, third = collect_dicts(result)
    assert (first["url"], second["url"]) == ("/6/", "/7/")
    assert first["photo"] == second["photo"] == urls[7]
    assert first["distance"] < 0.05 < third["distance"]


def test_readable_images_produce_unit_vectors(spark, tmp_path):
    for name, shape in {
        "dot": (1, 1, 3),
        "grey": (40, 3, 1),
        "clear": (5, 33, 4),
    }.items():
        save_png(tmp_path, name, np.full(shape, 128))
    (tmp_path / "broken").write_bytes(b"not a picture")
    photos = scan_photos(spark, str(tmp_path))

    norms = {
        photo: np.linalg.norm(vector)
        for photo, vector in collect_sorted_tuples(image_vectors(photos))
    }
    assert norms == pytest.approx({"dot": 1, "grey": 1, "clear": 1})
    with pytest.raises(ValueError, match="exactly one"):
        search_by_image(
            photos, image_vectors(photos), make_df(spark, "listing_history", [])
        )
