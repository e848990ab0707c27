"""The NumPy LSTM kernel: gradients, a hand-computed step, Adam and learning."""

import math
import tracemalloc

import numpy as np

from quantfold.functions import lstm


def _numeric_grad(model, x, y, key, j, eps=1e-6):
    flat = model.params[key].reshape(-1)
    old = flat[j]
    flat[j] = old + eps
    up = np.mean((model.forward(x) - y) ** 2)
    flat[j] = old - eps
    down = np.mean((model.forward(x) - y) ** 2)
    flat[j] = old
    return (up - down) / (2 * eps)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = lstm.LSTM.init(3, 5, 2, rng, dtype=np.float64)
    x = rng.normal(size=(4, 6, 3))
    y = rng.normal(size=4)
    _, grads = model.loss_and_grads(x, y)
    for key, value in model.params.items():
        for j in range(0, value.size, max(1, value.size // 9)):
            num = _numeric_grad(model, x, y, key, j)
            ana = grads[key].reshape(-1)[j]
            assert math.isclose(num, ana, rel_tol=1e-4, abs_tol=1e-8), (key, j, num, ana)


def test_single_step_by_hand():
    # one unit, one layer, one step: z = w_ih x + b_ih + b_hh (state starts at 0)
    weights = {"l0.w_ih": [0.1, 0.2, 0.3, 0.4], "l0.w_hh": [0.0, 0.0, 0.0, 0.0],
               "l0.b_ih": [0.0, 0.1, 0.0, 0.0], "l0.b_hh": [0.0, 0.0, 0.2, 0.0],
               "head.w": [2.0], "head.b": [0.5]}
    model = lstm.LSTM.from_flat(weights, 1, 1, 1, dtype=np.float64)
    x = 1.5
    sig = lambda v: 1 / (1 + math.exp(-v))
    i, f = sig(0.1 * x), sig(0.2 * x + 0.1)
    g, o = math.tanh(0.3 * x + 0.2), sig(0.4 * x)
    c = f * 0.0 + i * g
    h = o * math.tanh(c)
    expected = 2.0 * h + 0.5
    got = model.forward(np.array([[[x]]]))[0]
    assert math.isclose(got, expected, rel_tol=1e-12)


def test_flat_round_trip_and_sizes():
    rng = np.random.default_rng(2)
    model = lstm.LSTM.init(9, 7, 3, rng)
    flat = model.flat()
    assert list(flat) == lstm.layer_keys(3)
    sizes = lstm.expected_sizes(9, 7, 3)
    assert {k: len(v) for k, v in flat.items()} == sizes
    again = lstm.LSTM.from_flat(flat, 9, 7, 3)
    x = rng.random((3, 60, 9), dtype=np.float32)
    assert np.allclose(again.forward(x), model.forward(x))


def test_adam_first_step_moves_by_lr():
    params = {"w": np.array([1.0, -2.0])}
    opt = lstm.Adam(params, lr=0.1)
    opt.step(params, {"w": np.array([0.5, -3.0])})
    # with bias correction the first step is lr * sign(g) (up to eps)
    assert np.allclose(params["w"], [0.9, -1.9], atol=1e-6)


def test_windows_are_views_with_targets():
    rows = np.arange(70 * 2, dtype=np.float32).reshape(70, 2)
    view, targets = lstm.windows(rows, 60, 1)
    assert view.shape == (10, 60, 2)
    assert list(targets) == list(range(60, 70))
    assert np.array_equal(view[3], rows[3:63])
    view2, targets2 = lstm.windows(rows, 60, 2)
    assert view2.shape == (9, 60, 2) and targets2[0] == 61
    assert np.array_equal(view2[0], rows[0:60])
    empty, none = lstm.windows(rows[:60], 60, 1)
    assert empty.shape[0] == 0 and len(none) == 0


def test_loss_falls_on_a_sine_wave():
    t = np.arange(400, dtype=np.float32)
    series = (np.sin(t / 8.0) + 1.0) / 2.0
    rows = np.stack([series, np.zeros_like(series)], axis=1)
    view, targets = lstm.windows(rows, 20, 1)
    y = series[targets]
    rng = np.random.default_rng(3)
    model = lstm.LSTM.init(2, 16, 1, rng)
    tr, va, pruned = lstm.train(model, view[:300], y[:300], view[300:], y[300:], 15, 0.01, 32,
                                np.random.default_rng(4))
    assert pruned is None
    assert tr[-1] < tr[0] * 0.5
    assert va[-1] < va[0]


def test_training_is_deterministic_for_a_seed():
    rng_rows = np.random.default_rng(5)
    rows = rng_rows.random((120, 3), dtype=np.float32)
    view, targets = lstm.windows(rows, 30, 1)
    y = rows[targets, 0]
    out = []
    for _ in range(2):
        model = lstm.LSTM.init(3, 8, 2, np.random.default_rng(lstm.seed_from(1, "T", 0)))
        lstm.train(model, view[:70], y[:70], view[70:], y[70:], 2, 0.01, 16,
                   np.random.default_rng(lstm.seed_from(1, "T", 0, "order")))
        out.append(model.flat())
    assert out[0] == out[1]


def test_median_stopping_inside_training():
    rows = np.random.default_rng(6).random((100, 2), dtype=np.float32)
    view, targets = lstm.windows(rows, 20, 1)
    y = rows[targets, 0]
    model = lstm.LSTM.init(2, 4, 1, np.random.default_rng(7))
    medians = [float("nan")] * 3 + [0.0] * 7   # impossible to beat from epoch 3 on
    _, va, pruned = lstm.train(model, view[:60], y[:60], view[60:], y[60:], 10, 0.01, 16,
                               prune_medians=medians, warmup=3)
    assert pruned == 3 and len(va) == 4


def test_gradients_match_over_many_steps():
    rng = np.random.default_rng(8)
    model = lstm.LSTM.init(2, 4, 2, rng, dtype=np.float64)
    steps = 2 * lstm.BLOCK_STEPS + 3
    x, y = rng.normal(size=(3, steps, 2)), rng.normal(size=3)
    _, grads = model.loss_and_grads(x, y)
    for key, value in model.params.items():
        num = _numeric_grad(model, x, y, key, value.size // 2)
        assert math.isclose(num, grads[key].reshape(-1)[value.size // 2], rel_tol=1e-4, abs_tol=1e-8), key


def test_training_takes_hardly_any_new_memory_per_batch():
    rng = np.random.default_rng(9)
    model = lstm.LSTM.init(9, 32, 1, rng)
    x, y = rng.random((32, 60, 9), dtype=np.float32), rng.random(32, dtype=np.float32)
    model.loss_and_grads(x, y)
    tracemalloc.start()
    model.loss_and_grads(x, y)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < x.shape[0] * x.shape[1] * 4 * model.hidden * x.itemsize  # less than one set of gates
