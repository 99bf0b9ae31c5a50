"""Training: local steps bring the loss down as steps on all rows do, and private draws are secret."""

import math

import numpy as np
import pytest

from cellguard.functions import autoencoder as ae

WAVES = np.sin(np.arange(12)[:, None] * 0.5 + np.arange(8)[None, :])


@pytest.fixture(scope="module")
def sequences(spark):
    """Waves of random size, so that a small model can learn them."""
    sizes = np.random.default_rng(4).uniform(0.2, 1.0, 3000)
    rows = [(i, (size * WAVES).tolist(), 0) for i, size in enumerate(sizes.tolist())]
    return spark.createDataFrame(rows, "window_id long, x array<array<double>>, label int").repartition(4)


def test_summed_gradient_equals_the_sum_of_each_sequences():
    x = np.random.default_rng(2).normal(size=(30, 12, 8))
    weights = ae.init_weights(layers=2)
    each, summed = (ae.loss_and_grad(weights, x, num_heads=2, each=e)[1] for e in (True, False))
    for name in weights:
        np.testing.assert_allclose(summed[name], each[name].sum(0), atol=1e-9)
