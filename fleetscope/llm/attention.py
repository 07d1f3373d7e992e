"""A small causal self-attention model in numpy: log-probabilities of token windows, and their gradients.

Tokens are numbers below ``classes ** 2``.  A token's probability is that of its
class (``token // classes``) times its own within the class, so the output costs
two short softmaxes instead of one long one.  A token hears the tokens before it
through one attention head with a learnt weight per distance; a layer of
rectified units follows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(times: np.ndarray, width: int = 32, window: int = 32, units: int = 64, seed: int = 7) -> Weights:
    """Weights for windows of up to ``window`` tokens, random but for the tokens' frequencies.

    ``times`` says how often each token occurs, by class and member.
    """
    rng, classes = np.random.default_rng(seed), len(times)
    times = times + 0.5

    def normal(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    def zeros(*shape: int) -> np.ndarray:
        return np.zeros(shape, np.float32)

    return {
        "embed": normal(classes**2, width, scale=0.5), "key": normal(width, width, scale=1 / width), "value": normal(width, width, scale=0.05),
        "distance": np.linspace(0, -4, window, dtype=np.float32),
        "up": normal(width, units, scale=width**-0.5), "up_bias": zeros(units), "down": normal(units, width, scale=0.05),
        "class": normal(width, classes, scale=0.05), "class_bias": np.log(times.sum(1) / times.sum()).astype(np.float32),
        "member": normal(classes, width, classes, scale=0.05), "member_bias": np.log(times / times.sum(1, keepdims=True)).astype(np.float32),
    }


def _choice(logits: np.ndarray, chosen: np.ndarray, with_slope: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of the chosen column of each row, and its slope in the logits (which are overwritten)."""
    at = np.arange(len(chosen))
    np.clip(logits, -80, 80, out=logits)
    log = logits[at, chosen]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    log -= np.log(total)
    if not with_slope:
        return log, None
    logits /= -total[:, None]
    logits[at, chosen] += 1
    return log, logits


def log_probs(w: Weights, seen: np.ndarray, following: np.ndarray, scored: np.ndarray, grads: Weights | None = None) -> np.ndarray:
    """Natural log-probability of ``following`` at the ``scored`` places, each given the tokens ``seen`` up to it.

    All three are (windows, length); the result is flat, in reading order.  With
    ``grads``, the gradient of the sum is added to its arrays.
    """
    n, length = seen.shape
    width, classes = w["embed"].shape[1], len(w["class_bias"])
    ago = np.arange(length)[:, None] - np.arange(length)
    weight = np.where(ago >= 0, np.exp(w["distance"][np.maximum(ago, 0)]), np.float32(0))  # nothing is heard from later places

    x = w["embed"][seen]
    flat = x.reshape(-1, width)
    key, value = ((flat @ w[name]).reshape(x.shape) for name in ("key", "value"))
    heard = x @ key.transpose(0, 2, 1)
    np.clip(heard, -40, 40, out=heard)
    np.exp(heard, out=heard)
    heard *= weight
    total = heard @ np.ones(length, np.float32)
    told = heard @ value
    told /= total[..., None]

    places = np.flatnonzero(scored)
    y = (flat + told.reshape(-1, width))[places]
    up = y @ w["up"]
    up += w["up_bias"]
    np.maximum(up, 0, out=up)
    out = y + up @ w["down"]
    kind, member = np.divmod(following.reshape(-1)[places], classes)
    logs, slope = _choice(out @ w["class"] + w["class_bias"], kind, grads is not None)
    order = np.argsort(kind.astype(np.uint16), kind="stable")  # tokens of one class together
    ends = np.searchsorted(kind[order], np.arange(classes + 1))
    of_kind = [(c, slice(ends[c], ends[c + 1])) for c in np.flatnonzero(np.diff(ends))]
    sorted_out, logits = out[order], np.empty((len(order), classes), np.float32)
    for c, rows in of_kind:
        np.matmul(sorted_out[rows], w["member"][c], out=logits[rows])
        logits[rows] += w["member_bias"][c]
    within, member_slope = _choice(logits, member[order], grads is not None)
    logs[order] += within
    if grads is None:
        return logs

    grads["class"] += out.T @ slope
    grads["class_bias"] += slope.sum(0)
    d_out = slope @ w["class"].T
    for c, rows in of_kind:
        grads["member"][c] += sorted_out[rows].T @ member_slope[rows]
        grads["member_bias"][c] += member_slope[rows].sum(0)
        d_out[order[rows]] += member_slope[rows] @ w["member"][c].T
    d_up = (d_out @ w["down"].T) * (up > 0)
    grads["down"] += up.T @ d_out
    grads["up"] += y.T @ d_up
    grads["up_bias"] += d_up.sum(0)
    d_flat = np.zeros_like(flat)
    d_flat[places] = d_out + d_up @ w["up"].T
    d_told = d_flat.reshape(x.shape)
    share = heard / total[..., None]
    d_share = d_told @ value.transpose(0, 2, 1)
    d_heard = share * (d_share - (told * d_told).sum(-1, keepdims=True))
    grads["distance"][:length] += np.bincount(ago[ago >= 0], d_heard.sum(0)[ago >= 0], length).astype(np.float32)
    d_key = (d_heard.transpose(0, 2, 1) @ x).reshape(flat.shape)
    d_value = (share.transpose(0, 2, 1) @ d_told).reshape(flat.shape)
    grads["key"] += flat.T @ d_key
    grads["value"] += flat.T @ d_value
    d_flat = d_flat + (d_heard @ key).reshape(flat.shape) + d_key @ w["key"].T + d_value @ w["value"].T
    by_token = np.argsort(seen, axis=None, kind="stable")
    tokens, first = np.unique(seen.reshape(-1)[by_token], return_index=True)
    grads["embed"][tokens] += np.add.reduceat(d_flat[by_token], first)
    return logs


def train(w: Weights, seen: np.ndarray, following: np.ndarray, scored: np.ndarray, rate: float, last_rate: float, batch: int = 64) -> None:
    """One pass over the windows in steps of the Adam method, at a rate that falls evenly; changes ``w`` in place."""
    mean, square = ({k: np.zeros_like(a) for k, a in w.items()} for _ in range(2))
    steps = -(-len(seen) // batch)
    for step in range(steps):
        rows, grads = slice(step * batch, (step + 1) * batch), {k: np.zeros_like(a) for k, a in w.items()}
        count = max(len(log_probs(w, seen[rows], following[rows], scored[rows], grads)), 1)
        now = rate + (last_rate - rate) * step / steps
        scale = np.float32(now * (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1)))
        for k, g in grads.items():
            g /= count
            mean[k] += np.float32(0.1) * (g - mean[k])
            square[k] += np.float32(0.01) * (g * g - square[k])
            w[k] += scale * mean[k] / (np.sqrt(square[k]) + np.float32(1e-8))
