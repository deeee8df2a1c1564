"""Numerics of the network: gradients, optimizer steps, the forward pass by hand."""

import math

import numpy as np
import pandas as pd

from hearth.ml.network import Network, Optimizer, train_epoch
from hearth.ml.predict import predict_column


def hand_network():
    # The weights of a small fixed network whose output is worked out by hand.
    return Network(("a", "b"), [np.array([[1.0, -1.0], [0.5, -1.0]]),
                                np.array([[1.0, 2.0], [3.0, 4.0]]),
                                np.array([[0.5], [0.25]])],
                   [np.array([0.0, 1.0]), np.array([-1.0, 0.0]), np.array([0.1])],
                   ["relu", "relu", "linear"])


def test_forward_pass_by_hand():
    out = hand_network().predict(np.array([[1.0, 2.0], [np.nan, 1.0]]))
    assert math.isclose(out[0], 1.6) and math.isnan(out[1])


def test_udf_matches_hand_value_and_nulls(spark):
    df = spark.createDataFrame(pd.DataFrame({"a": [1.0, None, 1.0], "b": [2.0, 2.0, float("nan")]}))
    got = [r.p for r in df.select(predict_column(spark, hand_network()).alias("p")).collect()]
    assert math.isclose(got[0], 1.6) and got[1] is None and got[2] is None


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    net = Network.init(("a", "b", "c"), (4, 3), seed=3)
    # Non-zero biases keep every unit away from the ReLU kink at exactly 0.
    net = Network(net.features, net.weights, [rng.normal(scale=0.3, size=b.shape) for b in net.biases],
                  net.activations)
    x, y = rng.normal(size=(16, 3)), rng.normal(size=16)
    _, grad = net.loss_and_grad(x, y)
    p = net.flat()
    for i in range(0, len(p), 5):
        e = np.zeros_like(p); e[i] = 1e-6
        up = net.with_flat(p + e).loss_and_grad(x, y)[0]
        down = net.with_flat(p - e).loss_and_grad(x, y)[0]
        assert math.isclose(grad[i], (up - down) / 2e-6, rel_tol=1e-4, abs_tol=1e-7)


def test_adam_first_step():
    opt = Optimizer.create("Adam", 0.001, 1)
    out = opt.update(np.array([1.0]), np.array([0.5]))
    m, v = 0.1 * 0.5, 0.001 * 0.25
    lr_t = 0.001 * math.sqrt(1 - 0.999) / (1 - 0.9)
    assert math.isclose(out[0], 1.0 - lr_t * m / (math.sqrt(v) + 1e-7), rel_tol=1e-12)


def test_adadelta_first_step():
    opt = Optimizer.create("Adadelta", 1.0, 1)
    out = opt.update(np.array([1.0]), np.array([0.5]))
    acc = 0.05 * 0.25
    step = math.sqrt(1e-7) / math.sqrt(acc + 1e-7) * 0.5
    assert math.isclose(out[0], 1.0 - step, rel_tol=1e-9)


def test_optimizer_state_round_trip():
    opt = Optimizer.create("Adam", 0.01, 3)
    opt.update(np.ones(3), np.array([0.1, -0.2, 0.3]))
    back = Optimizer.from_state("Adam", 0.01, opt.state())
    assert back.step == opt.step and all(np.allclose(a, b) for a, b in zip(back.slots, opt.slots))


def test_training_reduces_loss_on_a_linear_target():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(512, 2)); y = 2 * x[:, 0] - x[:, 1]
    net = Network.init(("a", "b"), (8, 8), seed=0)
    opt = Optimizer.create("Adam", 0.01, net.size)
    first = None
    for epoch in range(20):
        net, loss = train_epoch(net, opt, x, y, 32, np.random.default_rng(epoch))
        first = first if first is not None else loss
    assert loss < first / 10


def test_shards_trained_together_equal_shards_trained_alone():
    from hearth.ml.network import train_shards
    rng = np.random.default_rng(0)
    shards = [(x, x[:, 0] - np.abs(x[:, 1])) for x in (rng.normal(size=(n, 2)) for n in (70, 5, 200, 64))]
    net = Network.init(("a", "b"), (5, 4), seed=0)
    for name in ("Adam", "Adadelta"):
        start = Optimizer.create(name, 0.01, net.size)
        params, opts, losses = train_shards(net, start, shards, 32, [np.random.default_rng(i) for i in range(4)])
        for i, (x, y) in enumerate(shards):
            order, alone, opt, total = np.random.default_rng(i).permutation(len(y)), net.flat(), Optimizer.create(
                name, 0.01, net.size), 0.0
            for rows in np.split(order, range(32, len(y), 32)):
                loss, grad = net.with_flat(alone).loss_and_grad(x[rows], y[rows])
                alone, total = opt.update(alone, grad), total + loss
            assert np.allclose(params[i], alone, atol=1e-12) and math.isclose(losses[i], total)
            assert np.allclose(opts[i].state(), opt.state(), atol=1e-12)


def test_adam_step_in_place_takes_no_further_memory():
    import tracemalloc
    size = 100_000
    opt = Optimizer.create("Adam", 0.01, size)
    params, grad, scratch = np.zeros(size), np.ones(size), np.empty(size)
    expected = Optimizer.create("Adam", 0.01, size).update(params, grad)
    tracemalloc.start()
    opt.update_inplace(params, grad, scratch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < params.nbytes / 10 and np.allclose(params, expected, atol=1e-15)


def test_short_last_batch_beside_a_full_one():
    from hearth.ml.network import train_shards
    rng = np.random.default_rng(0)
    shards = [(x, x[:, 0]) for x in (rng.normal(size=(n, 2)) for n in (40, 64))]
    net = Network.init(("a", "b"), (5, 4), seed=0)
    start = Optimizer.create("Adam", 0.01, net.size)
    together, _, losses = train_shards(net, start, shards, 32, [np.random.default_rng(i) for i in range(2)])
    for i, shard in enumerate(shards):
        alone, _, loss = train_shards(net, start, [shard], 32, [np.random.default_rng(i)])
        assert np.allclose(together[i], alone[0], atol=1e-12) and math.isclose(losses[i], loss[0])
