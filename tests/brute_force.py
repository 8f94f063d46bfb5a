"""Brute-force reference implementations of the model jobs, computed on full in-memory matrices."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from decimal import Decimal
from statistics import NormalDist

import numpy as np
import pandas as pd

from tests.support import query

BASE = [
    "score",
    "genre_count",
    "producer_count",
    "studio_count",
    "voice_actor_count",
    "year",
]
LABEL = "log_members"
ALPHAS = [0.1, 1.0, 10.0, 50.0, 100.0]

_QUADRATURE = np.polynomial.legendre.leggauss(600)


def f_survival(value: float, d1: int, d2: int) -> float:
    """Return the F survival function, using quadrature of the beta density with a trigonometric substitution."""
    nodes, weights = _QUADRATURE
    start = math.atan(math.sqrt(d1 * value / d2))
    half_width = (math.pi / 2 - start) / 2
    angles = start + half_width * (nodes + 1)
    log_beta = math.lgamma(d1 / 2) + math.lgamma(d2 / 2) - math.lgamma((d1 + d2) / 2)
    tail = (
        2
        * half_width
        * weights
        @ np.exp(
            (d1 - 1) * np.log(np.sin(angles))
            + (d2 - 1) * np.log(np.cos(angles))
            - log_beta
        )
    )
    return float(tail) if tail >= 1e-12 else 0.0


def t_critical_value(dof: int) -> float:
    low, high = 1.9, 13.0
    for _ in range(42):
        mid = (low + high) / 2
        low, high = (mid, high) if f_survival(mid**2, 1, dof) > 0.05 else (low, mid)
    return low


def r2_and_rmse(actual, predicted) -> tuple[float, float]:
    mse = np.mean((actual - predicted) ** 2)
    return 1 - mse / np.var(actual), math.sqrt(mse)


def bin_indices(values, low, high, bins) -> list[int]:
    return np.digitize(values, np.linspace(low, high, bins + 1)[:-1]).tolist()


class OlsFit:
    def __init__(self, rows: pd.DataFrame, features: list[str], label: str = LABEL):
        self.terms = ["const"]
        for name in features:
            if np.linalg.matrix_rank(rows[[*self.terms, name]].to_numpy(float)) > len(
                self.terms
            ):
                self.terms.append(name)
        self.x = rows[self.terms].to_numpy(float)
        self.y = rows[label].to_numpy(float)
        self.n, self.k = self.x.shape
        norms = np.linalg.norm(self.x, axis=0)
        self.solver = np.linalg.pinv(self.x / norms) / norms[:, None]
        self.coef = dict(zip(self.terms, self.solver @ self.y))
        self.residuals = self.y - self.predict(rows)
        self.ssr = self.residuals @ self.residuals
        self.r2 = 1 - self.ssr / (self.n * np.var(self.y))
        self.variance = self.ssr / (self.n - self.k)
        self.error = dict(
            zip(self.terms, np.sqrt(self.variance * np.sum(self.solver**2, axis=1)))
        )
        self.adj_r2 = 1 - (1 - self.r2) * (self.n - 1) / (self.n - self.k)
        self.log_likelihood = sum(
            np.log(
                [
                    NormalDist(0, math.sqrt(self.ssr / self.n) or 1).pdf(e)
                    for e in self.residuals
                ]
            )
        )
        self.aic, self.bic = (
            self.k * penalty - 2 * self.log_likelihood
            for penalty in (2, math.log(self.n))
        )

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return rows[self.terms].to_numpy(float) @ list(self.coef.values())

    def p_value(self, term: str) -> float:
        return f_survival((self.coef[term] / self.error[term]) ** 2, 1, self.n - self.k)


def ridge(
    rows: pd.DataFrame, features: list[str], alpha: float, scaled: bool = False
) -> pd.Series:
    """Fit ridge as augmented least squares: one pseudo-observation per feature shrinks its weight toward zero."""
    x = rows[["const", *features]].to_numpy(float)
    scale = (
        np.where(x.std(axis=0) > 1e-12, x.std(axis=0), 1)
        if scaled
        else np.ones(x.shape[1])
    )
    augmented = np.vstack([x, math.sqrt(alpha) * np.diag(scale)[1:]])
    return pd.Series(
        np.linalg.lstsq(augmented, np.r_[rows[LABEL], np.zeros(len(features))])[0],
        ["const", *features],
    )


def predict_linear(weights: pd.Series, rows: pd.DataFrame) -> np.ndarray:
    return rows[weights.index].to_numpy(float) @ weights.to_numpy()


def variance_inflation_factors(
    rows: pd.DataFrame, features: list[str]
) -> dict[str, float]:
    return {
        name: 1
        / (1 - OlsFit(rows, [other for other in features if other != name], name).r2)
        for name in features
    }


class Study:
    """Expected output rows for the model jobs, with one method per job."""

    def __init__(self, source: str, table: str = "build_features"):
        self.source = source
        titles = (
            query(source, table)
            .filter("members >= 0")
            .project("* REPLACE (year(start_date) AS start_date)")
            .df()
        )
        self.titles = titles.assign(
            const=1.0,
            year=titles.start_date,
            log_members=np.log1p(titles.members * 1.0),
        )
        rows = self.titles.dropna(subset=["score", "year", "type"])
        digests = [
            hashlib.md5(f"42:{anime_id}".encode()).hexdigest()[:8]
            for anime_id in rows.anime_id
        ]
        self.types = sorted(set(rows.type))[1:]
        self.rows = self.encoded(
            rows.assign(digest=digests).sort_values(["digest", "anime_id"])
        )
        self.all_features = [
            *BASE,
            *(f"type_{title_type}" for title_type in self.types),
        ]
        self.features = [
            name for name in self.all_features if name != "type_TV Special"
        ]
        test_size = math.ceil(len(rows) / 5)
        self.test, self.train = self.rows[:test_size], self.rows[test_size:]
        self.fit = OlsFit(self.train, self.features)

    def encoded(self, rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(
            const=1.0,
            **{
                f"type_{title_type}": (rows.type == title_type) * 1.0
                for title_type in self.types
            },
        )

    def ols_coefficients(self):
        fit = self.fit
        t_crit = t_critical_value(self.fit.n - self.fit.k)
        for position, term in enumerate(["const", *self.features]):
            if term not in fit.coef:
                yield position, term, *[None] * 6
                continue
            coef, se = fit.coef[term], fit.error[term]
            yield position, term, coef, se, coef / se, fit.p_value(
                term
            ), coef - t_crit * se, coef + t_crit * se

    def ols_fit_stats(self):
        fit = self.fit
        dof = (fit.k - 1, fit.n - fit.k)
        f_value = fit.r2 / dof[0] / ((1 - fit.r2) / dof[1])
        stats = fit.log_likelihood, fit.aic, fit.bic, np.linalg.cond(fit.x)
        return [
            (
                fit.n,
                *dof,
                fit.r2,
                fit.adj_r2,
                f_value,
                f_survival(f_value, *dof),
                *stats,
            )
        ]

    def variance_inflation(self):
        const_ssr = np.linalg.lstsq(
            self.rows[self.all_features].to_numpy(float), self.rows.const
        )[1][0]
        vifs = variance_inflation_factors(self.rows, self.all_features)
        return [
            ("const", len(self.rows) / const_ssr, False),
            *((name, vif, bool(vif >= 5)) for name, vif in vifs.items()),
        ]

    def ols_residuals(self):
        return zip(
            self.train.anime_id,
            self.fit.y,
            self.fit.predict(self.train),
            self.fit.residuals,
        )

    def residual_tests(self):
        e, n = self.fit.residuals, self.fit.n
        skew, kurtosis = (np.mean((e / e.std()) ** power) for power in (3, 4))
        jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)

        y = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
        beta = (
            3
            * (n**2 + 27 * n - 70)
            * (n + 1)
            * (n + 3)
            / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
        )
        w2 = math.sqrt(2 * (beta - 1)) - 1
        z_skew = math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(
            math.log(math.sqrt(w2))
        )
        x = (
            (kurtosis - 3 * (n - 1) / (n + 1))
            * (n + 1)
            / math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 3) * (n + 5)))
        )
        b1 = (
            216
            * (n**2 - 5 * n + 2) ** 2
            * (n + 3)
            * (n + 5)
            / (((n + 7) * (n + 9)) ** 2 * n * (n - 2) * (n - 3))
        )
        a = 6 + 16 / b1 + 8 * math.sqrt(b1 + 4) / b1
        root = np.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
        z_kurtosis = (1 - 2 / (9 * a) - root) * math.sqrt(4.5 * a)
        omnibus = z_skew**2 + z_kurtosis**2

        pvals = [
            p if (p := math.exp(-statistic / 2)) >= 1e-12 else 0.0
            for statistic in (jarque_bera, omnibus)
        ]
        return [
            (
                n,
                skew,
                kurtosis,
                jarque_bera,
                pvals[0],
                omnibus,
                pvals[1],
                np.sum(np.diff(e) ** 2) / self.fit.ssr,
            )
        ]

    def residuals_vs_fitted(self):
        axes = self.fit.predict(self.train), self.fit.residuals
        edges = [np.linspace(values.min(), values.max(), 41) for values in axes]
        bin_counts = Counter(
            zip(
                *(
                    bin_indices(values, values.min(), values.max(), 40)
                    for values in axes
                )
            )
        )
        return [
            (i, j, edges[0][i - 1], edges[1][j - 1], count)
            for (i, j), count in bin_counts.items()
        ]

    def residual_qq(self):
        ranked = enumerate(sorted(self.fit.residuals), 1)
        return [
            (rank, NormalDist().inv_cdf(rank / (self.fit.n + 1)), residual)
            for rank, residual in ranked
        ]

    def residual_histogram(self):
        bins = max(
            len(np.histogram_bin_edges(self.fit.residuals, rule)) - 1
            for rule in ("fd", "sturges")
        )
        counts, edges = np.histogram(self.fit.residuals, bins)
        return zip(range(1, bins + 1), edges, edges[1:], counts.tolist())

    def residual_density(self):
        e = self.fit.residuals
        bandwidth = e.std(ddof=1) * len(e) ** -0.2
        for i, x in enumerate(np.linspace(e.min(), e.max(), 200)):
            yield i, x, np.mean(np.exp(-(((x - e) / bandwidth) ** 2) / 2)) / (
                bandwidth * math.sqrt(2 * math.pi)
            )

    def influential_titles(self):
        fit = self.fit
        leverage = np.sum(fit.x * fit.solver.T, axis=1)
        for anime_id, h, e in zip(self.train.anime_id, leverage, fit.residuals):
            if (
                abs(1 - h) > 1e-9
                and (cooks_d := e**2 * h / (fit.k * fit.variance * (1 - h) ** 2))
                > 4 / fit.n
            ):
                yield anime_id, h, e, cooks_d

    def actual_vs_predicted(self):
        axes = np.array([self.test[LABEL], self.fit.predict(self.test)])
        bin_counts = Counter(
            zip(*(bin_indices(values, axes.min(), axes.max(), 30) for values in axes))
        )
        return [
            (*bin_pair, count, axes.min(), axes.max())
            for bin_pair, count in bin_counts.items()
        ]

    def error_by_segment(self):
        decades = [str(int(year) // 10 * 10) for year in self.test.year]
        test = self.test.assign(
            decade=decades, all="all", predicted=self.fit.predict(self.test)
        )
        for dimension in ("type", "decade", "all"):
            for segment, rows in test.groupby(dimension):
                errors = rows[LABEL] - rows.predicted
                r2 = (
                    r2_and_rmse(rows[LABEL], rows.predicted)[0]
                    if rows[LABEL].nunique() > 1
                    else None
                )
                yield dimension, segment, len(rows), errors.mean(), math.sqrt(
                    np.mean(errors**2)
                ), r2

    def studios_beating_model(self):
        residuals = self.rows.assign(
            residual=self.rows[LABEL] - self.fit.predict(self.rows)
        )
        company_names = dict(
            query(self.source, "load_companies").project("company_id, name").fetchall()
        )
        for company_id, rows in (
            query(self.source, "studio_credits")
            .df()
            .merge(residuals)
            .groupby("company_id")
        ):
            if len(rows) >= 10:
                yield int(company_id), company_names[company_id], len(
                    rows
                ), rows.residual.mean(), rows.residual.sem()

    def ridge_coefficients(self):
        return [
            (position, *term)
            for position, term in enumerate(
                ridge(self.train, self.features, 10).items()
            )
        ]

    def ridge_grid_search(self):
        folds = [self.train.loc[index] for index in np.array_split(self.train.index, 5)]
        scores = {alpha: [] for alpha in ALPHAS}
        for alpha in ALPHAS:
            for fold in folds:
                weights = ridge(
                    self.train.drop(fold.index), self.features, alpha, scaled=True
                )
                scores[alpha].append(
                    r2_and_rmse(fold[LABEL], predict_linear(weights, fold))[0]
                )
        best_alpha = max(ALPHAS, key=lambda alpha: np.mean(scores[alpha]))
        for alpha in ALPHAS:
            for fold_no, (fold, r2) in enumerate(zip(folds, scores[alpha]), 1):
                yield Decimal(str(alpha)), fold_no, len(fold), r2, np.mean(
                    scores[alpha]
                ), alpha == best_alpha

    def tuned_ridge_coefficients(self):
        alpha = float(next(row[0] for row in self.ridge_grid_search() if row[-1]))
        for position, (term, coef) in enumerate(
            ridge(self.train, self.features, alpha, scaled=True).items()
        ):
            yield position, term, coef, (
                coef * self.train[term].std(ddof=0) if position else None
            ), alpha

    def linear_predictions(self):
        ridge_predictions = predict_linear(
            ridge(self.train, self.features, 10), self.test
        )
        return zip(
            self.test.anime_id,
            self.test[LABEL],
            self.fit.predict(self.test),
            ridge_predictions,
        )

    def stream_predictions(self):
        is_complete = "accepted AND score IS NOT NULL AND start_date IS NOT NULL AND type IS NOT NULL"
        titles = query(self.source, "title_rows").filter(is_complete)
        titles = titles.project(
            "line_no, anime_id, score, type, year(start_date) AS year"
        )
        counts = query(self.source, "build_features").project(
            "anime_id, COLUMNS('_count')"
        )
        rows = self.encoded(titles.df().merge(counts.df(), how="left").fillna(0))
        return zip(rows.line_no, rows.anime_id, self.fit.predict(rows))

    def score_model(self):
        fit = OlsFit(self.train, self.features[1:], "score")
        metrics = r2_and_rmse(self.test.score, fit.predict(self.test))
        return [
            (term, fit.coef.get(term), fit.error.get(term), *metrics)
            for term in ["const", *self.features[1:]]
        ]

    def ols_interactions(self):
        train, test = (
            rows.assign(
                a=(rows.score - 7.5).clip(lower=0),
                b=rows.score * rows.producer_count,
                c=(rows.year - 2010) ** 2,
            )
            for rows in (self.train, self.test)
        )
        extended = OlsFit(train, [*self.features, *"abc"])
        partial_f = (
            (self.fit.ssr - extended.ssr)
            / (extended.k - self.fit.k)
            / extended.variance
        )
        for name, fit, f_value in (
            ("base", self.fit, None),
            ("extended", extended, partial_f),
        ):
            yield name, fit.k, fit.r2, *r2_and_rmse(
                test[LABEL], fit.predict(test)
            ), f_value

    def ols_by_type_and_year(self):
        for (title_type, year), rows in self.rows.groupby(["type", "year"]):
            stats = [None] * 4
            if len(rows) >= 10:
                fit = OlsFit(rows, ["score", "producer_count"])
                stats = [
                    *map(fit.coef.get, ["const", "score", "producer_count"]),
                    fit.r2,
                ]
            yield title_type, int(year), len(rows), *stats

    def backtest_by_year(self):
        for year, rows in self.rows.groupby("year"):
            train = self.rows[self.rows.year < year]
            stats = [None] * 5
            if len(train) >= 100:
                fit = OlsFit(train, self.features)
                errors = rows[LABEL] - fit.predict(rows)
                baseline_errors = rows[LABEL] - train[LABEL].mean()
                r2 = (
                    r2_and_rmse(rows[LABEL], fit.predict(rows))[0]
                    if rows[LABEL].nunique() > 1
                    else 0.0
                )
                stats = [
                    fit.k,
                    errors.mean(),
                    math.sqrt(np.mean(errors**2)),
                    r2,
                    math.sqrt(np.mean(baseline_errors**2)),
                ]
            yield int(year), len(train), len(rows), *stats

    def backward_elimination(self):
        candidates = list(
            dict.fromkeys(
                [
                    *self.features,
                    *self.all_features,
                    "company_count",
                    "japanese_va_count",
                    "episodes",
                ]
            )
        )
        fit = OlsFit(self.train, candidates)
        yield from (
            (name, 0, None, None) for name in candidates if name not in fit.coef
        )
        for step in range(1, fit.k):
            least_significant = max(fit.terms[:0:-1], key=fit.p_value)
            if fit.p_value(least_significant) <= 0.05:
                break
            yield least_significant, step, fit.coef[least_significant], fit.p_value(
                least_significant
            )
            fit = OlsFit(
                self.train,
                [name for name in fit.terms[1:] if name != least_significant],
            )
        yield from (
            (name, None, fit.coef[name], fit.p_value(name)) for name in fit.terms[1:]
        )

    def prune_collinear_features(self):
        vifs = variance_inflation_factors(
            self.rows, [*BASE, "company_count", "japanese_va_count"]
        )
        while max(vifs.values()) >= 5:
            most_collinear = max(vifs, key=vifs.get)
            yield most_collinear, 9 - len(vifs), vifs[most_collinear]
            vifs = variance_inflation_factors(
                self.rows, [name for name in vifs if name != most_collinear]
            )
        yield from ((name, None, vif) for name, vif in vifs.items())

    def refine_ols(self):
        corrected = Study(self.source, "export_features")
        fits = {
            "initial": OlsFit(corrected.train, corrected.all_features),
            "refined": corrected.fit,
        }
        return [
            (name, fit.n, fit.k, fit.r2, fit.adj_r2, fit.aic, fit.bic)
            for name, fit in fits.items()
        ]

    def producer_trend_line(self):
        fit, grid, weights = self.trend()
        margin = t_critical_value(fit.n - 2) * np.sqrt(
            fit.variance * np.sum(weights**2, axis=1)
        )
        return zip(
            range(100),
            grid,
            weights @ fit.y,
            weights @ fit.y - margin,
            weights @ fit.y + margin,
        )

    def trend(self) -> tuple[OlsFit, np.ndarray, np.ndarray]:
        """Return the OLS fit on producer count, its evaluation grid, and each title's weight in each prediction."""
        fit = OlsFit(self.titles, ["producer_count"])
        grid = np.linspace(fit.x[:, 1].min(), fit.x[:, 1].max(), 100)
        return fit, grid, np.column_stack([np.ones(100), grid]) @ fit.solver


def fit_reference_forest(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, num_trees: int, min_leaf: int = 1
):
    """Fit a random forest of fully grown trees and return its predictions for ``x_test`` and feature importances."""
    rng = np.random.default_rng(0)
    predictions = np.zeros(len(x_test))
    importances = np.zeros(x.shape[1])
    for _ in range(num_trees):
        gains = np.zeros(x.shape[1])
        nodes = [(rng.integers(len(y), size=len(y)), np.arange(len(x_test)))]
        while nodes:
            rows, test_rows = nodes.pop()
            order = np.argsort(x[rows], axis=0)
            values = np.take_along_axis(x[rows], order, axis=0)
            labels = y[rows][order] - y[rows].mean()
            n_left = np.arange(1, len(rows))[:, None]
            valid_splits = (values[1:] > values[:-1]) & (
                np.minimum(n_left, len(rows) - n_left) >= min_leaf
            )
            gain = (
                valid_splits
                * np.cumsum(labels, axis=0)[:-1] ** 2
                * len(rows)
                / (n_left * (len(rows) - n_left))
            )
            if gain.max(initial=0) < 1e-12:
                predictions[test_rows] += y[rows].mean() / num_trees
                continue
            split, feature = rng.choice(np.argwhere(gain > gain.max() * (1 - 1e-12)))
            threshold = values[split : split + 2, feature].mean()
            gains[feature] += gain.max()
            nodes.append(
                (
                    rows[x[rows, feature] <= threshold],
                    test_rows[x_test[test_rows, feature] <= threshold],
                )
            )
            nodes.append(
                (
                    rows[x[rows, feature] > threshold],
                    test_rows[x_test[test_rows, feature] > threshold],
                )
            )
        importances += gains / gains.sum() / num_trees
    return predictions, importances
