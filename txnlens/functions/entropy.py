"""Entropy and information gain of a binary label, in bits."""

# Gains are compared at this precision, so that the order of summation cannot break a tie.
GAIN_DIGITS = 9


def entropy(frauds: str, n: str, term_digits: int | None = None) -> str:
    """Compute the entropy of ``n`` rows with ``frauds`` positives; exactly 0 for a single class.

    ``term_digits`` rounds each class's term before the two are added.
    """

    def entropy_term(count: str) -> str:
        probability = f"(({count}) / ({n}))"
        bits = f"-{probability} * log2({probability})"
        return bits if term_digits is None else f"bround({bits}, {term_digits})"

    non_frauds = f"({n}) - ({frauds})"
    return f"if(({frauds}) > 0 AND {non_frauds} > 0, {entropy_term(frauds)} + {entropy_term(non_frauds)}, 0D)"


def conditional_entropy(frauds: str, n: str, term_digits: int | None = None) -> str:
    """Aggregate one row per branch into the mean branch entropy, weighted by row count."""
    return f"sum({n} * {entropy(frauds, n, term_digits)}) / sum({n})"


def binary_information_gain(
    left_frauds: str, left_non_frauds: str, frauds: str, non_frauds: str
) -> str:
    """Compute the unrounded gain of a binary split from the left-child and parent class counts.

    This is evaluated for every candidate threshold, so it uses the ``x * ln(x)`` form, which needs
    no conditionals and only one division.
    """

    def x_ln_x(count: str) -> str:
        return f"({count}) * ln(greatest({count}, 1D))"

    def weighted_entropy(a: str, b: str) -> str:
        return f"({x_ln_x(f'({a}) + ({b})')} - {x_ln_x(a)} - {x_ln_x(b)})"

    parent = weighted_entropy(frauds, non_frauds)
    left = weighted_entropy(left_frauds, left_non_frauds)
    right = weighted_entropy(
        f"({frauds}) - ({left_frauds})", f"({non_frauds}) - ({left_non_frauds})"
    )
    return f"(({parent} - {left} - {right}) / (ln(2) * greatest({frauds} + {non_frauds}, 1D)))"
