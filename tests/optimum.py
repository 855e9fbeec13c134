"""Reference solver for class-balanced logistic regression, using Newton's method on small arrays."""

import numpy as np


def fit_balanced_logit(x, labels, binomial=False):
    """Fit to the exact optimum and return the sorted classes and a function that predicts their probabilities."""
    classes, y, class_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    weights = (len(y) / (len(classes) * class_counts))[y]
    feature_means = x.mean(axis=0)
    fitted_classes = [1] if binomial else list(range(len(classes)))
    penalty = np.tile([1.0] * x.shape[1] + [0.0], len(fitted_classes))

    def build_design_matrix(features):
        return np.column_stack([features - feature_means, np.ones(len(features))])

    def predict_log_proba(theta, features):
        margins = np.zeros((len(features), len(classes)))
        margins[:, fitted_classes] = (
            build_design_matrix(features) @ theta.reshape(len(fitted_classes), -1).T
        )
        return margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)

    def objective(theta):
        return (
            penalty @ theta**2 / 2
            - weights @ predict_log_proba(theta, x)[np.arange(len(y)), y]
        )

    theta, design = np.zeros(len(penalty)), build_design_matrix(x)
    for _ in range(200):
        p = np.exp(predict_log_proba(theta, x))
        gradient = (
            np.concatenate(
                [design.T @ (weights * (p[:, k] - (y == k))) for k in fitted_classes]
            )
            + penalty * theta
        )
        hessian = np.block(
            [
                [
                    (design.T * (weights * p[:, j] * ((j == k) - p[:, k]))) @ design
                    for k in fitted_classes
                ]
                for j in fitted_classes
            ]
        )
        step = np.linalg.solve(hessian + np.diag(penalty + 1e-9), gradient)
        if gradient @ step < 1e-9:
            return list(classes), lambda features: np.exp(
                predict_log_proba(theta, features)
            )
        while objective(theta - step) > objective(theta):
            step /= 2
        theta = theta - step
    raise AssertionError("Newton's method did not converge")
