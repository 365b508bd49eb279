"""Ready-to-run jobs over a folder of landed tables.

Each job takes a session and the folder that holds one `<table>.parquet` per
landed table, applies the defaults a daily run uses, and returns a DataFrame.
Jobs that keep a store write it under a fresh folder in the cluster's
checkpoint directory (a cold start), so that they can be rerun side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schema as S
from .operators.calendar import nearest_open_days
from .operators.dedupe import keep_last
from .operators.returns import with_cumulative_return, with_daily_return
from .operators import scaling as SC
from .plans import audits as A
from .plans import daily as D
from .plans import factors as FA
from .plans import features as FE
from .plans import forecast as FC
from .plans import ingest as I
from .plans import panel as P
from .plans import point_in_time as PT
from .plans import portfolios as PF
from .plans import quality as Q
from .plans import refresh as R
from .plans import replay as RP
from .sources import landed as L
from .sources import export as X
from .sources import sheets
from .streaming import price_upsert as SU
from .streaming import quarantine as SQ
from .sources.store import materialize, new_scratch, scan_store, scan_table, write_months

# The evaluation day of the bundled defaults: the first day after the landed
# history ends (the last landed trading day is 2024-12-30).
AS_OF = dt.date(2025, 1, 1)
# Default ingest range: the 2024 trading year.
INGEST_START = dt.date(2024, 1, 2)
INGEST_END = dt.date(2024, 12, 30)
MARKET = "KOSPI"


def sources(folder: str) -> L.MarketSources:
    return L.MarketSources.from_folder(folder)


# ---------------------------------------------------------------------------
# Landed data: merge and returns


def dedupe_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed price bar key resolved to its last-arriving row, taken whole."""
    bars = L.price_bars(spark, sources(folder))
    return keep_last(bars, ["trade_date", "ticker"]).select(*S.PRICE_BARS.fieldNames())


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Daily return in percent of every landed bar key, missing closes carried forward."""
    bars = keep_last(L.price_bars(spark, sources(folder)), ["trade_date", "ticker"])
    return with_daily_return(
        bars.select("trade_date", "ticker", "close"), order="trade_date"
    )


# ---------------------------------------------------------------------------
# Refresh and backfill of the stores


def _refresh(spark: SparkSession, folder: str, dataset: str, as_of: dt.date = AS_OF,
             store: str | None = None) -> R.RefreshResult:
    store = store or new_scratch(spark, f"store-{dataset}")
    return R.refresh(spark, sources(folder), R.DATASETS[dataset], store, as_of,
                     f"{store}_staging")


def refresh_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the landed closes due into a (new) price store and recomputes returns."""
    return _refresh(spark, folder, "price").table


def refresh_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts landed fundamentals, minus excluded tickers, into a (new) store."""
    return _refresh(spark, folder, "fundamental").table


def refresh_market_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts landed market caps, volumes and traded values into a (new) store."""
    return _refresh(spark, folder, "market_cap").table


def _backfill(spark: SparkSession, folder: str, dataset: str,
              as_of: dt.date = AS_OF) -> R.RefreshResult:
    store = new_scratch(spark, f"store-{dataset}")
    return R.backfill(spark, sources(folder), R.DATASETS[dataset], store, as_of,
                      f"{store}_staging")


def backfill_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The last 365 days of closes through as_of, with returns, replacing the store."""
    return _backfill(spark, folder, "price").table


def backfill_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """The last 365 days of fundamentals through as_of, no exclusions, replacing the store."""
    return _backfill(spark, folder, "fundamental").table


def backfill_market_caps(spark: SparkSession, folder: str) -> DataFrame:
    """The last 365 days of market caps through as_of, replacing the store."""
    return _backfill(spark, folder, "market_cap").table


def reload_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price store after reloading 2024 for the tickers whose requests failed."""
    src = sources(folder)
    store = new_scratch(spark, "store-price")
    _refresh(spark, folder, "price", store=store)
    tickers = R.dataset_universe(spark, src, R.PRICES, AS_OF, (MARKET,))
    failed = I.window_failures(L.fetch_requests(spark, src), "price", tickers, INGEST_START, INGEST_END)
    arrived = L.reload_bars(spark, src).where(F.col("trade_date").between(F.lit(INGEST_START), F.lit(INGEST_END)))
    R.reload_prices(spark, store, arrived, tickers.join(failed, "ticker", "left_semi"), f"{store}_staging")
    return scan_store(spark, store, S.PRICE_STORE).drop("month")


def refresh_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: high-water mark of the landed table, end day, start day, freshness."""
    return R.refresh_plan(spark, sources(folder), AS_OF)


def last_trading_day(spark: SparkSession, folder: str) -> DataFrame:
    """For every calendar day, the nearest open day on or before it within a week."""
    return nearest_open_days(L.market_days(spark, sources(folder)))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Latest landed trading day and row count per dataset and ticker, and overall."""
    src = sources(folder)
    out = None
    for name in R.DATASETS:
        t = L.landed(spark, src, name).select("ticker", "trade_date")
        per = (
            t.rollup("ticker")
            .agg(F.max("trade_date").alias("latest_date"), F.count("*").alias("rows"))
            # The rollup's grand-total row carries ticker NULL; landed tickers never are.
            .select(F.lit(name).alias("dataset"), "ticker", "latest_date", "rows")
        )
        out = per if out is None else out.unionByName(per)
    return out


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed in each cold-start refresh window, rows stored, universe size."""
    src = sources(folder)
    parts = []
    for name, ds in R.DATASETS.items():
        res = _refresh(spark, folder, name)
        tickers = R.dataset_universe(spark, src, ds, AS_OF, (MARKET,))
        loaded = (
            L.landed(spark, src, name)
            .where(F.col("trade_date").between(F.lit(res.start), F.lit(res.end)))
            .join(tickers.select("ticker"), "ticker", "left_semi")
        )
        for kind, frame in (("loaded", loaded), ("stored", res.table), ("universe", tickers)):
            parts.append(frame.select(F.lit(name).alias("dataset"), F.lit(kind).alias("kind")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # One grouped count per dataset and kind; no join of one-row aggregates.
    return rows.groupBy("dataset").agg(
        *[F.count_if(F.col("kind") == k).cast("long").alias(c)
          for k, c in (("loaded", "rows_loaded"), ("stored", "rows_stored"),
                       ("universe", "universe_size"))]
    )


# ---------------------------------------------------------------------------
# Universe and ingest


def universe_scan(spark: SparkSession, folder: str) -> DataFrame:
    """KOSPI tickers listed on as_of, with their current names."""
    tickers = L.ticker_universe(spark, sources(folder))
    return I.universe(tickers, AS_OF, (MARKET,), require_listed=True)


def _ingest_rows(spark: SparkSession, folder: str, dataset: str, skip_excluded: bool):
    return I.ingest(spark, sources(folder), dataset, INGEST_START, INGEST_END, AS_OF,
                    (MARKET,), skip_excluded=skip_excluded).rows()


def price_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landed price rows of the universe for 2024, with names and arrival order."""
    return _ingest_rows(spark, folder, "price", False)


def fundamental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landed fundamentals of the universe minus excluded tickers, for 2024."""
    return _ingest_rows(spark, folder, "fundamental", True)


def market_cap_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landed market-cap rows of the universe for 2024."""
    return _ingest_rows(spark, folder, "market_cap", False)


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged provider request that raised or lacked required columns."""
    return I.request_failures(L.fetch_requests(spark, sources(folder)))


# ---------------------------------------------------------------------------
# Stores and reference files


def store_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The landed fundamentals read as a stored table, non-finite doubles nulled."""
    return scan_table(spark, sources(folder).fundamentals_raw, S.FUNDAMENTALS_RAW)


def store_write(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshed prices written partitioned by month, then read back with the month."""
    res = _refresh(spark, folder, "price")
    target = new_scratch(spark, "store-write")
    write_months(spark, res.table, target, S.PRICE_STORE, f"{target}_staging")
    return scan_store(spark, target, S.PRICE_STORE)


def sector_sheet_rows(spark: SparkSession, src: L.MarketSources) -> DataFrame:
    """Every sheet row with its zero-padded ticker and all seven text columns."""
    return sheets.sector_sheet_rows(sheets.sector_sheet(spark, src))


def sector_sheet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet row with its zero-padded ticker and all seven text columns."""
    return sector_sheet_rows(spark, sources(folder))


def exclusion_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The set of tickers on any exclusion list."""
    return I.exclusions(spark, sources(folder))


# ---------------------------------------------------------------------------
# The panel


def panel_of(spark: SparkSession, src: L.MarketSources, clean_rows: bool) -> DataFrame:
    """The daily panel over freshly refreshed stores of `src`, optionally cleaned."""
    return P.build(spark, src, AS_OF, clean_rows=clean_rows)


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The uncleaned 15-column daily panel over freshly refreshed stores."""
    return panel_of(spark, sources(folder), False)


def clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel without excluded tickers and with missing returns set to 0."""
    return panel_of(spark, sources(folder), True)


def cumulative_return(spark: SparkSession, folder: str) -> DataFrame:
    """Growth index of every eligible ticker: 1.1 means up ten percent since day one."""
    src = sources(folder)
    prices = _refresh(spark, folder, "price").table
    eligible = prices.join(I.exclusions(spark, src), "ticker", "left_anti").na.fill(
        {"return_pct": 0.0}
    )
    return with_cumulative_return(eligible).select(
        "date", "ticker", "close", "return_pct", "growth", "cum_return"
    )


# ---------------------------------------------------------------------------
# Scaled features


def _features_input(spark: SparkSession, folder: str) -> DataFrame:
    return clean_panel(spark, folder)


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """The clean panel with its eleven scaled feature columns appended."""
    return FE.feature_table(_features_input(spark, folder))


def _scaled(spark: SparkSession, folder: str, *outputs: str, **kw) -> DataFrame:
    return FE.scaled_columns(_features_input(spark, folder), outputs, **kw)


def close_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Closes scaled to 0..1 within each ticker's history."""
    return _scaled(spark, folder, "close_scaled")


def market_cap_sector_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Log market caps scaled to 0..1 within each sector."""
    return _scaled(spark, folder, "market_cap_sector_scaled")


def market_cap_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Log market caps scaled to 0..1 across the market."""
    return _scaled(spark, folder, "market_cap_scaled")


def volume_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Log volumes robust-scaled across the market with exact quartiles."""
    return _scaled(spark, folder, "volume_scaled")


def traded_value_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Log traded values scaled to 0..1 within each ticker's history."""
    return _scaled(spark, folder, "traded_value_scaled")


def per_eps_sector_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Price/earnings and earnings per share robust-scaled within sectors."""
    return _scaled(spark, folder, "per_sector_scaled", "eps_sector_scaled")


def pbr_bps_ticker_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Price/book robust-scaled and book value standardised within each ticker."""
    return _scaled(spark, folder, "pbr_sector_scaled", "bps_sector_scaled")


def dividend_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Dividend yield and dividend per share scaled to 0..1 across the market."""
    return _scaled(spark, folder, "div_yield_scaled", "dps_scaled")


def approx_volume_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Log volumes robust-scaled across the market with approximate quartiles."""
    return _scaled(spark, folder, "volume_scaled", quantiles="approx")


def approx_sector_robust_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Sector robust scaling with approximate quartiles for sectors over 10,000 values."""
    return _scaled(spark, folder, "per_sector_scaled", "eps_sector_scaled",
                   approx_above=10_000)


def scale_features_prose_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Per-ticker robust volume and traded value, sector z-scores of PER and EPS,
    sector min-max of dividends."""
    return FE.scaled_columns(_features_input(spark, folder),
                             [s.output for s in SC.PROSE_SCALERS], scalers=SC.PROSE_SCALERS)


def scaler_fit_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted statistics of the eleven default scalers per group."""
    return FE.fit_parameters(_features_input(spark, folder))


def model_input_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature row's eleven scaled values packed into one array."""
    return FE.feature_vectors(scale_features(spark, folder))


def model_input_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and day, the feature vectors of its last twenty trading rows."""
    return FE.feature_sequences(model_input_vectors(spark, folder))


# ---------------------------------------------------------------------------
# Panel reports


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per ticker and column in the uncleaned panel, with totals."""
    return Q.null_counts(build_panel(spark, folder))


def top_null_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """The forty tickers with the most missing values in the uncleaned panel."""
    return Q.top_null_tickers(null_counts(spark, folder))


def panel_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Every uncleaned panel row with its position by name, then date."""
    return Q.panel_positions(build_panel(spark, folder))


def panel_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first five uncleaned panel rows in panel order."""
    return Q.panel_head(build_panel(spark, folder))


HISTORY_TICKER = "950010"


def ticker_history(spark: SparkSession, folder: str) -> DataFrame:
    """The clean daily history of the most traded ticker, with growth since day one."""
    return Q.ticker_history(clean_panel(spark, folder), HISTORY_TICKER)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The clean panel exported as CSV with a header, read back with the panel schema."""
    target = new_scratch(spark, "panel-csv")
    X.export_csv(clean_panel(spark, folder), target)
    return X.read_exported_csv(spark, target)


# ---------------------------------------------------------------------------
# Data checks


def price_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days whose close refresh runs delivered with different values."""
    src = sources(folder)
    return A.price_restatements(L.price_bars(spark, src), L.fetch_requests(spark, src))


def sector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers listed more than once in the sector sheet."""
    return A.sector_duplicates(sheets.sector_sheet(spark, sources(folder)))


def missing_sector_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers with stored prices and no sector sheet row."""
    src = sources(folder)
    return A.missing_sector_tickers(refresh_prices(spark, folder),
                                    sheets.sector_sheet(spark, src),
                                    L.ticker_universe(spark, src))


def ticker_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    """Open days in the refresh window on which a listed ticker has no stored price."""
    src = sources(folder)
    res = _refresh(spark, folder, "price")
    tickers = L.ticker_universe(spark, src)
    kospi = tickers.where(
        (F.col("market") == MARKET)
        & (F.col("delisted_on").isNull() | (F.col("delisted_on") > F.lit(AS_OF)))
    )
    return A.ticker_gap_days(res.table, kospi, L.market_days(spark, src),
                             AS_OF - dt.timedelta(days=R.LOOKBACK_DAYS), res.end)


def reload_failed_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Failed requests whose window still lacks landed rows, with the open days missing."""
    src = sources(folder)
    keys = None
    for name in R.DATASETS:
        k = L.landed(spark, src, name).select(F.lit(name).alias("dataset"), "ticker",
                                              "trade_date")
        keys = k if keys is None else keys.unionByName(k)
    return A.reload_failed_ranges(L.fetch_requests(spark, src), keys, L.market_days(spark, src),
                                  L.ticker_universe(spark, src))


def exclusion_list_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Exclusion entries against what the provider returns for fundamentals."""
    src = sources(folder)
    return A.exclusion_list_drift(I.exclusions(spark, src), L.fetch_requests(spark, src),
                                  L.fundamentals_raw(spark, src), L.ticker_universe(spark, src))


def closed_day_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bars stamped with a closed day or a day outside the calendar."""
    src = sources(folder)
    return A.closed_day_bars(L.price_bars(spark, src), L.market_days(spark, src))


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Bars per days between trading day and arrival, live and refresh-run."""
    src = sources(folder)
    return A.arrival_lateness(L.price_bars(spark, src), L.fetch_requests(spark, src))


# ---------------------------------------------------------------------------
# Monthly factors


def month_end_cross_section(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's last clean row of every month."""
    return FA.month_end(clean_panel(spark, folder))


def _cross_section(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(month_end_cross_section(spark, folder), "cross-section")


def monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month returns from month-end closes."""
    return FA.monthly_returns(_cross_section(spark, folder))


def value_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cheapness ranks by positive price/book and price/earnings."""
    return FA.value_ranks(_cross_section(spark, folder))


def momentum_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Three- and six-month momentum from month-end closes."""
    return FA.momentum(_cross_section(spark, folder))


def quality_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly return on equity, earnings growth and its stability, with a score."""
    return FA.quality(_cross_section(spark, folder))


def low_volatility_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Sample deviation of each ticker's last sixty daily returns."""
    return FA.low_volatility(clean_panel(spark, folder))


def size_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly market-cap ranks, smallest first."""
    return FA.size_ranks(_cross_section(spark, folder))


def factor_quintile_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Mean next-month return of five score buckets per factor and month."""
    cross = _cross_section(spark, folder)
    return FA.quintile_returns(cross, FA.monthly_returns(cross))


def factor_long_short(spark: SparkSession, folder: str) -> DataFrame:
    """Favoured minus opposite bucket per factor and month, compounded."""
    return FA.long_short(factor_quintile_returns(spark, folder))


def sector_factor_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The factor bucket analysis within each sector."""
    panel = materialize(clean_panel(spark, folder), "clean-panel")
    cross = materialize(FA.month_end(panel), "cross-section")
    return FA.sector_quintile_returns(cross, FA.monthly_returns(cross), FA.ticker_sectors(panel))


def sector_balanced_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Next-month return of an equal-sector, equal-stock portfolio."""
    panel = materialize(clean_panel(spark, folder), "clean-panel")
    cross = materialize(FA.month_end(panel), "cross-section")
    return FA.sector_balanced(FA.monthly_returns(cross), FA.ticker_sectors(panel))


# ---------------------------------------------------------------------------
# Scheduled, multi-market and streaming jobs


MARKETS = ("KOSPI", "KOSDAQ")


def multi_market_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The uncleaned panel of KOSPI and KOSDAQ, each from its own stores, with the market."""
    return D.multi_market_panel(spark, sources(folder), new_scratch(spark, "markets"), AS_OF,
                                MARKETS)


def daily_feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The after-close job on a fresh work folder; returns the feature table written."""
    return D.daily_feature_refresh(spark, sources(folder), new_scratch(spark, "daily"),
                                   AS_OF).features


def stream_price_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The price store kept current from the landed bar feed read as a stream."""
    src = sources(folder)
    work = new_scratch(spark, "stream-prices")
    names = L.ticker_universe(spark, src).where(F.col("market") == MARKET).select("ticker", "name")
    feed = SU.read_feed(spark, f"{folder}/{{price_bars.parquet}}")
    SU.run_price_upsert(spark, feed, names, f"{work}/store", f"{work}/checkpoint",
                        f"{work}/staging")
    return SU.stored_prices(spark, f"{work}/store")


def stream_ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Failed requests reported from the request log read as a stream."""
    work = new_scratch(spark, "stream-quarantine")
    requests = SQ.read_requests(spark, f"{folder}/{{fetch_requests.parquet}}")
    SQ.run_quarantine(requests, f"{work}/out", f"{work}/checkpoint")
    return SQ.reported(spark, f"{work}/out")


def replay_refresh_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The price store as the logged daily refresh runs built it, run by run."""
    return RP.replay(spark, sources(folder), new_scratch(spark, "replay"))


# ---------------------------------------------------------------------------
# Added reports


def growth_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Every eligible ticker's clean daily history with its sector and growth index."""
    return Q.growth_by_sector(clean_panel(spark, folder))


def refresh_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Requests of the three cold-start refreshes that raised or lacked columns."""
    src = sources(folder)
    end = R.end_day(L.market_days(spark, src), AS_OF)
    start = AS_OF - dt.timedelta(days=R.LOOKBACK_DAYS)
    out = None
    for name, ds in R.DATASETS.items():
        tickers = R.dataset_universe(spark, src, ds, AS_OF, (MARKET,))
        f = I.window_failures(L.fetch_requests(spark, src), name, tickers, start, end).select(
            F.lit(name).alias("dataset"), "ticker", "error", "batch_id", "window_start",
            "window_end")
        out = f if out is None else out.unionByName(f)
    return out


# ---------------------------------------------------------------------------
# Backtests and forecasts


def close_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored closes that disagree with market capitalisation per share."""
    src = sources(folder)
    res = _refresh(spark, folder, "price")
    bars = L.price_bars(spark, src)
    if res.start is not None:
        bars = bars.where(F.col("trade_date").between(F.lit(res.start), F.lit(res.end)))
    return A.close_reconciliation(res.table, bars, L.market_caps_raw(spark, src), L.fetch_requests(spark, src))


def point_in_time_cross_section(spark: SparkSession, folder: str) -> DataFrame:
    """Each month-end of 2024 as it was known on that day."""
    return PT.cross_sections(spark, sources(folder), dt.date(2024, 1, 1), dt.date(2024, 12, 31), MARKET)


def factor_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock's group by value, momentum, quality, low volatility and size, month by month."""
    panel = materialize(clean_panel(spark, folder), "clean-panel")
    return PF.classify(materialize(FA.month_end(panel), "cross-section"), panel)


def factor_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Daily values of one monthly rebalanced portfolio per factor, and of the market."""
    panel = materialize(clean_panel(spark, folder), "clean-panel")
    groups = materialize(PF.classify(materialize(FA.month_end(panel), "cross-section"), panel), "groups")
    return PF.backtest(groups, panel, L.market_days(spark, sources(folder)))


def factor_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return, risk and worst loss of the factor portfolios next to the market."""
    return PF.performance(materialize(factor_backtest(spark, folder), "backtest"))


def next_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the next daily return from October 2024 on, by a model trained on the days before."""
    rows = materialize(FC.features(clean_panel(spark, folder)), "features")
    saved = new_scratch(spark, "next-return-model")
    FC.train(rows).write().save(saved)
    later = rows.where((F.col("date") >= F.lit(FC.SPLIT)) & F.col("target").isNotNull())
    return FC.score(later, FC.PipelineModel.load(saved)).select("date", "ticker", F.col("target").alias("actual"), "predicted")
