"""Dense vector maths used inside tasks: exact nearest centres and nearest-neighbour ratio tests."""

from __future__ import annotations

import numpy as np


def _exact_sq(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Squared distances of each row of X to each row of C, summed from differences."""
    out = np.empty((X.shape[0], C.shape[0]))
    step = max(1, int(2_000_000 // max(1, C.shape[0] * C.shape[1])))
    for i in range(0, X.shape[0], step):
        d = X[i : i + step, None, :] - C[None, :, :]
        out[i : i + step] = np.einsum("ijk,ijk->ij", d, d)
    return out


def nearest_rows(X: np.ndarray, C: np.ndarray, tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of C for each row of X (lowest index on ties) and that squared distance.

    A matrix product ranks the centres; rows whose best two are within ``tol`` (relative)
    are re-ranked with exact differences, so ties and near-ties are decided exactly.
    """
    X = np.asarray(X, dtype=np.float64)
    C = np.asarray(C, dtype=np.float64)
    if X.shape[0] == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    xx = np.einsum("ij,ij->i", X, X)[:, None]
    cc = np.einsum("ij,ij->i", C, C)[None, :]
    approx = xx - 2.0 * (X @ C.T) + cc
    if C.shape[0] == 1:
        best = np.zeros(X.shape[0], dtype=np.int64)
    else:
        part = np.partition(approx, 1, axis=1)[:, :2]
        best = np.argmin(approx, axis=1)
        close = (part[:, 1] - part[:, 0]) <= tol * np.maximum(1.0, np.abs(part[:, 0]) + xx[:, 0])
        if close.any():
            idx = np.where(close)[0]
            best[idx] = np.argmin(_exact_sq(X[idx], C), axis=1)
    diff = X - C[best]
    return best, np.einsum("ij,ij->i", diff, diff)


def nearest_two(A: np.ndarray, B: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of A the index of its nearest row of B, and the two smallest distances (Euclidean).

    Candidates are ranked with one matrix product; the three closest per row are then
    re-measured from differences, so the distances are exact (for integer descriptors the
    product itself is exact). What B lacks is infinitely far.
    """
    A = np.asarray(A, dtype=np.float64)
    B = np.asarray(B, dtype=np.float64)
    if A.shape[0] == 0 or B.shape[0] == 0:
        return np.zeros(A.shape[0], dtype=np.int64), np.full(A.shape[0], np.inf), np.full(A.shape[0], np.inf)
    m = min(3, B.shape[0])
    bb = np.einsum("ij,ij->i", B, B)[None, :]
    unusable = np.flatnonzero(~np.isfinite(bb[0]))
    # rank candidates in row chunks so one large frame never builds a huge matrix
    step = max(1, 1_000_000 // max(1, B.shape[0]))
    cand = np.empty((A.shape[0], m), dtype=np.int64)
    for i in range(0, A.shape[0], step):
        a = A[i : i + step]
        approx = a @ B.T
        approx *= -2.0
        approx += bb  # A's own squares are the same for a whole row
        approx[:, unusable] = np.inf
        rows = np.arange(len(a))
        for n in range(m):
            cand[i : i + step, n] = nearest = approx.argmin(axis=1)
            approx[rows, nearest] = np.inf
    diff = A[:, None, :] - B[cand]
    exact = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
    order = np.lexsort((cand, exact), axis=1)
    rows = np.arange(A.shape[0])
    first = order[:, 0]
    return cand[rows, first], exact[rows, first], exact[rows, order[:, 1]] if m > 1 else np.full(A.shape[0], np.inf)


def ratio_matches(A: np.ndarray, B: np.ndarray, ratio: float = 0.8) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of A whose nearest row of B is closer than ``ratio`` × the second nearest (Euclidean).

    Returns (index in A, index in B of the nearest, nearest distance, second distance). With
    fewer than two rows in B nothing matches.
    """
    first, d1, d2 = nearest_two(A, B)
    keep = np.flatnonzero((d1 < ratio * d2) & (np.shape(B)[0] > 1))
    return keep, first[keep], d1[keep], d2[keep]


def fit_affine(src: np.ndarray, dst: np.ndarray) -> np.ndarray | None:
    """Least-squares 2×3 affine map from src to dst points; None when degenerate."""
    n = src.shape[0]
    if n < 3:
        return None
    M = np.hstack([src, np.ones((n, 1))])
    sol, _, rank, _ = np.linalg.lstsq(M, dst, rcond=None)
    if rank < 3:
        return None
    return sol.T


def fit_homography(src: np.ndarray, dst: np.ndarray) -> np.ndarray | None:
    """3×3 homography from ≥ 4 correspondences by the direct linear transform; None when degenerate."""
    n = src.shape[0]
    if n < 4:
        return None
    rows = []
    for (x, y), (u, v) in zip(src, dst):
        rows.append([-x, -y, -1, 0, 0, 0, u * x, u * y, u])
        rows.append([0, 0, 0, -x, -y, -1, v * x, v * y, v])
    _, s, vt = np.linalg.svd(np.asarray(rows, dtype=np.float64))
    H = vt[-1].reshape(3, 3)
    if abs(H[2, 2]) < 1e-12 or s[-2] < 1e-12:
        return None
    return H / H[2, 2]


def apply_transform(T: np.ndarray, pts: np.ndarray) -> np.ndarray:
    if T.shape == (2, 3):
        return pts @ T[:, :2].T + T[:, 2]
    h = np.hstack([pts, np.ones((pts.shape[0], 1))]) @ T.T
    w = np.where(np.abs(h[:, 2:3]) < 1e-12, 1e-12, h[:, 2:3])
    return h[:, :2] / w


def _affine_batch(src: np.ndarray, dst: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Affine maps (T, 2, 3) from point triples; ``ok`` marks non-degenerate triples."""
    M = np.concatenate([src[picks], np.ones(picks.shape + (1,))], axis=2)  # (T, 3, 3)
    D = dst[picks]  # (T, 3, 2)
    det = np.linalg.det(M)
    ok = np.abs(det) > 1e-9
    sol = np.zeros((picks.shape[0], 3, 2))
    if ok.any():
        sol[ok] = np.linalg.solve(M[ok], D[ok])
    return np.transpose(sol, (0, 2, 1)), ok


def _homography_batch(src: np.ndarray, dst: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Homographies (T, 3, 3) from point quadruples by a batched direct linear transform."""
    s = src[picks]
    d = dst[picks]
    x, y, u, v = s[..., 0], s[..., 1], d[..., 0], d[..., 1]
    z, o = np.zeros_like(x), np.ones_like(x)
    r1 = np.stack([-x, -y, -o, z, z, z, u * x, u * y, u], axis=-1)
    r2 = np.stack([z, z, z, -x, -y, -o, v * x, v * y, v], axis=-1)
    A = np.concatenate([r1, r2], axis=1)  # (T, 8, 9)
    _, sv, vt = np.linalg.svd(A)
    H = vt[:, -1, :].reshape(-1, 3, 3)
    ok = (np.abs(H[:, 2, 2]) > 1e-12) & (sv[:, -1] > 1e-12 * np.maximum(sv[:, 0], 1e-300))
    H[ok] = H[ok] / H[ok, 2, 2][:, None, None]
    return H, ok


def _residuals(T: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Distances (T, n) between each transform's image of src and dst."""
    (x, y), (u, v) = src.T, dst.T
    px, py, *w = (T[:, i, :1] * x + T[:, i, 1:2] * y + T[:, i, 2:] for i in range(T.shape[1]))  # far faster than one einsum
    if w:
        w = np.where(np.abs(w[0]) < 1e-12, 1e-12, w[0])
        px, py = px / w, py / w
    return np.sqrt((px - u) ** 2 + (py - v) ** 2)


def ransac(src: np.ndarray, dst: np.ndarray, model: str = "affine", tol: float = 5.0, trials: int = 1500, seed: int = 0):
    """The transform that most correspondences agree with, by seeded random sampling.

    All ``trials`` hypotheses are solved and scored at once; on equal inlier counts the
    earlier trial wins. The winner is refitted on its inliers when that keeps at least as
    many. Returns (transform or None, inlier mask).
    """
    n = src.shape[0]
    need = 3 if model == "affine" else 4
    mask = np.zeros(n, dtype=bool)
    if n < need:
        return None, mask
    rng = np.random.default_rng(seed)
    picks = np.argsort(rng.random((trials, n)), axis=1)[:, :need]
    Ts, ok = (_affine_batch if model == "affine" else _homography_batch)(src, dst, picks)
    if not ok.any():
        return None, mask
    counts = np.where(ok, (_residuals(Ts, src, dst) < tol).sum(axis=1), -1)
    best = int(np.argmax(counts))
    T = Ts[best]
    mask = _residuals(T[None], src, dst)[0] < tol
    fit = fit_affine if model == "affine" else fit_homography
    refit = fit(src[mask], dst[mask])
    if refit is not None:
        m2 = _residuals(refit[None], src, dst)[0] < tol
        if m2.sum() >= mask.sum():
            T, mask = refit, m2
    return T, mask
