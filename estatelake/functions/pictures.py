"""Image feature vectors built from colour layout, colour histograms and edge orientations.

The features need no trained model and are robust to resizing and recompression.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelake.functions.vectors import from_matrix, unit_rows

THUMBNAIL_SIDE = 16
LAYOUT_SIDE = 4
COLOUR_LEVELS = 4
EDGE_DIRECTIONS = 8


def image_feature_vector(image: str) -> Column:
    """Compute an L2-normalized feature vector for a decoded image in Spark's image schema."""

    def extract_features(images: pa.Array) -> pa.Array:
        thumbnails = (
            np.array([_thumbnail(**image.as_py()) for image in images], np.float32)
            / 256
        )
        features = [
            unit_rows(fn(thumbnails))
            for fn in (_layout, _colour_histograms, _edge_histograms)
        ]
        return from_matrix(unit_rows(np.hstack(features)).astype(np.float32))

    image_struct = F.expr(f"struct({image}.height, {image}.width, {image}.data)")
    return F.arrow_udf(extract_features, "array<float>")(image_struct)


def _thumbnail(height: int, width: int, data: bytes) -> np.ndarray:
    """Resize the whole image to a square thumbnail using average pooling."""
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, -1)[:, :, :3]
    for length in (height, width):
        starts = np.arange(THUMBNAIL_SIDE + 1) * length // THUMBNAIL_SIDE
        sizes = np.maximum(starts[1:] - starts[:-1], 1)[:, None, None]
        pixels = (np.add.reduceat(pixels, starts[:-1], dtype=float) / sizes).swapaxes(
            0, 1
        )
    return pixels.repeat(3 // pixels.shape[2], axis=2)


def _layout(thumbnails: np.ndarray) -> np.ndarray:
    stride = THUMBNAIL_SIDE // LAYOUT_SIDE
    pooled = thumbnails.reshape(-1, LAYOUT_SIDE, stride, LAYOUT_SIDE, stride, 3).mean(
        axis=(2, 4)
    )
    return pooled.reshape(len(thumbnails), -1) - 0.5


def _colour_histograms(thumbnails: np.ndarray) -> np.ndarray:
    bins = (thumbnails * COLOUR_LEVELS).astype(int) @ COLOUR_LEVELS ** np.arange(3)
    return _sqrt_histograms(bins, COLOUR_LEVELS**3, np.ones(bins.shape))


def _edge_histograms(thumbnails: np.ndarray) -> np.ndarray:
    grad_y, grad_x = np.gradient(thumbnails.mean(axis=3), axis=(1, 2))
    bins = np.rint(np.arctan2(grad_y, grad_x) / np.pi * EDGE_DIRECTIONS).astype(int)
    return _sqrt_histograms(
        bins % EDGE_DIRECTIONS, EDGE_DIRECTIONS, np.hypot(grad_y, grad_x)
    )


def _sqrt_histograms(
    bins: np.ndarray, num_bins: int, weights: np.ndarray
) -> np.ndarray:
    """Compute one histogram per image, taking the square root to downweight dominant bins."""
    offset_bins = bins + num_bins * np.arange(len(bins))[:, None, None]
    counts = np.bincount(offset_bins.ravel(), weights.ravel(), num_bins * len(bins))
    return np.sqrt(counts.reshape(-1, num_bins))
