"""Scalar reference implementations of Black-Scholes and binomial lattice option pricing."""

import math
from statistics import NormalDist


def scalar_black_scholes(option_type, spot, strike, years, rate, vol):
    sign = 1 if option_type == "call" else -1
    cdf = NormalDist().cdf
    d1 = (math.log(spot / strike) + (rate + vol * vol / 2) * years) / (
        vol * math.sqrt(years)
    )
    return sign * (
        spot * cdf(sign * d1)
        - strike * math.exp(-rate * years) * cdf(sign * (d1 - vol * math.sqrt(years)))
    )


def scalar_lattice(option_type, spot, strike, years, rate, vol, steps):
    sign = 1 if option_type == "call" else -1
    up = math.exp(vol * math.sqrt(years / steps))
    growth = math.exp(rate * years / steps)
    prob_up = (growth - 1 / up) / (up - 1 / up)
    values = [0.0] * (steps + 2)
    for step in range(steps, -1, -1):
        continuation = [
            (prob_up * values[n_up + 1] + (1 - prob_up) * values[n_up]) / growth
            for n_up in range(step + 1)
        ]
        values = [
            max(value, sign * (spot * up ** (2 * n_up - step) - strike))
            for n_up, value in enumerate(continuation)
        ]
    return values[0]
