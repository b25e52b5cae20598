"""Modelling samples prepared with pandas, used as reference data for testing the Spark jobs."""

import numpy as np
import pandas as pd

from strikemood.sources.tables import table_path
from strikemood.study import FEATURES, GROUP_KEY, LABEL


def read_samples(data_dir):
    return pd.read_parquet(table_path(data_dir, "pricing_samples")).sort_values(
        "sample_id"
    )


def load_model_groups(data_dir):
    """Return the mean-imputed (train, test) rows for each ticker and option type with enough rows in both splits."""
    samples = read_samples(data_dir)
    numeric_cols = [*FEATURES, LABEL]
    samples[numeric_cols] = samples[numeric_cols].fillna(
        samples.groupby(["ticker", "split_name"])[numeric_cols].transform("mean")
    )
    splits = {
        key: (group[group.split_name == "train"], group[group.split_name == "test"])
        for key, group in samples.dropna(subset=LABEL).groupby(list(GROUP_KEY))
    }
    return {
        key: (train, test)
        for key, (train, test) in splits.items()
        if len(train) >= 5 and len(test)
    }


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def median_error_ratio(groups, group_rmses):
    """Return the median ratio of group RMSE to the train-mean baseline's RMSE, over groups with 100+ train rows."""
    baselines = {
        key: rmse(test[LABEL] - train[LABEL].mean())
        for key, (train, test) in groups.items()
    }
    return np.median(
        [
            error / baselines[key]
            for key, error in group_rmses
            if len(groups[key][0]) >= 100
        ]
    )


def make_synthetic_samples(n_rows, ticker="AA", first_id=0):
    """Generate synthetic call options whose price depends only on moneyness and the VIX."""
    rng = np.random.default_rng(first_id)
    pdf = pd.DataFrame(rng.uniform(0.5, 1.5, (n_rows, len(FEATURES))), columns=FEATURES)
    pdf[LABEL] = 10 * pdf.spot / pdf.strike + 30 * pdf.vix
    pdf["split_name"] = np.where(pdf.index % 5 == 0, "test", "train")
    pdf["trade_date"] = (
        pd.Timestamp("2025-03-01") + pd.to_timedelta(pdf.index % 90, "D")
    ).date
    return pdf.assign(
        sample_id=pdf.index + first_id, ticker=ticker, option_type="call"
    ).to_dict("records")
