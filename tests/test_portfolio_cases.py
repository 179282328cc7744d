"""Hand-computed cases for portfolio characteristics.  All rows are made up for the tests."""

from pyspark.sql import functions as F

from holdwise.config import Settings
from holdwise.operators import ownership, portfolio

IQ_SCHEMA = "institution_id string, security_id string, quarter int, dollarholding double, sec_country string, " \
    "inst_country string, isem string, inst_origin string, is_dom int, is_dm int, is_em int, is_fm int"


def _tagged(spark, holdings, home="US", quarter=202004, inst="I"):
    tiers = {"US": "DM", "GB": "DM", "JP": "DM", "DE": "DM", "FR": "DM", "BR": "EM", "VN": "FM"}
    rows = []
    for i, (country, value) in enumerate(holdings):
        dom = int(country == home)
        tier = tiers[country]
        rows.append((inst, f"S{i}", quarter, value, country, home, tier, "North America", dom,
                     int(not dom and tier == "DM"), int(not dom and tier == "EM"), int(not dom and tier == "FM")))
    return spark.createDataFrame(rows, IQ_SCHEMA)


def test_assets_by_destination(spark):
    t = portfolio.portfolio_totals(_tagged(spark, [("US", 60.0), ("GB", 25.0), ("BR", 10.0), ("VN", 5.0)])).first()
    assert (t.aum, t.aum_dom, t.aum_for, t.aum_dm, t.aum_em, t.aum_fm) == (100.0, 60.0, 40.0, 25.0, 10.0, 5.0)
    assert (t.n, t.n_dom, t.n_for, t.n_dm, t.n_em, t.n_fm) == (4, 1, 3, 1, 1, 1)


def _scope(spark, holdings):
    countries = spark.createDataFrame(
        [("US", "North America"), ("JP", "Asia Pacific"), ("DE", "Europe"), ("FR", "Europe")], "iso string, region string"
    )
    tagged = _tagged(spark, holdings)
    cw = portfolio.country_weights(tagged)
    top_c = portfolio.dominant_country(cw, Settings())
    top_r = portfolio.dominant_region(portfolio.region_weights(tagged, countries), top_c, Settings())
    return top_c.join(top_r, ["institution_id", "quarter"]).first()


def test_scope_classification(spark):
    a = _scope(spark, [("US", 90.0), ("JP", 10.0)])
    assert (a.top_country, a.iscountry, a.isregion) == ("US", 1, 0)
    b = _scope(spark, [("DE", 50.0), ("FR", 30.0), ("US", 20.0)])
    assert (b.top_region, b.iscountry, b.isregion) == ("Europe", 0, 1)
    c = _scope(spark, [("US", 60.0), ("JP", 40.0)])
    assert (c.iscountry, c.isregion) == (0, 0)


def test_tied_top_country_gives_one_row_with_the_lowest_code(spark):
    cw = portfolio.country_weights(_tagged(spark, [("US", 50.0), ("JP", 50.0)]))
    rows = portfolio.dominant_country(cw, Settings()).collect()
    assert len(rows) == 1 and rows[0].top_country == "JP" and rows[0].iscountry == 0


def test_home_and_foreign_bias(spark):
    weights = spark.createDataFrame(
        [("I", 202004, "US", 2020, "US", 1, 0.6), ("I", 202004, "JP", 2020, "US", 0, 0.1), ("I", 202004, "GB", 2020, "US", 0, 0.2)],
        "institution_id string, quarter int, sec_country string, year int, inst_country string, is_dom int, ctry_weight double",
    )
    world = spark.createDataFrame(
        [(2020, c, 1.0, 1.0, 0.2, 0.2) for c in ("USA", "JPN", "GBR")],
        "year int, iso3 string, mv double, close double, weight double, weight_float double",
    )
    countries = spark.createDataFrame([("US", "USA"), ("JP", "JPN"), ("GB", "GBR")], "iso string, iso3 string")
    h = portfolio.home_bias(weights, world, countries).first()
    assert abs(h.homebias - 0.4) < 1e-12 and abs(h.homebias_norm - 0.5) < 1e-12
    fb = {r.sec_country: r.foreignbias for r in portfolio.foreign_bias(weights, world, countries).collect()}
    assert abs(fb["US"] - 0.5) < 1e-12 and abs(fb["JP"] + 0.5) < 1e-12 and fb["GB"] is None


def test_concentration_and_active_share(spark):
    tagged = _tagged(spark, [("US", 75.0), ("US", 25.0)])
    panel_rows = tagged.select("institution_id", "security_id", "quarter")
    cap = spark.createDataFrame([("S0", 202004, 10.0), ("S1", 202004, 10.0)], "security_id string, quarter int, own_mktcap double")
    weights = portfolio.portfolio_weights(tagged, panel_rows, cap)
    m = portfolio.concentration_measures(weights).first()
    assert abs(m.hhi - 0.625) < 1e-12 and abs(m.activeshare - 0.25) < 1e-12
    conc = sorted(r.conc for r in portfolio.position_concentration(weights).collect())
    assert conc == [-0.25, 0.25]


def _panel(spark, rows):
    return spark.createDataFrame(
        rows, "institution_id string, security_id string, quarter int, adj_price double, adj_holding double"
    )


def test_trades_and_churn(spark):
    p = _panel(spark, [
        ("I", "A", 202001, 10.0, 100.0), ("I", "A", 202002, 10.0, 150.0),
        ("I", "B", 202001, 10.0, 100.0), ("I", "B", 202002, 10.0, 80.0),
        ("I", "C", 202002, 10.0, 50.0), ("I", "D", 202001, 10.0, 70.0),
    ])
    trades = portfolio.position_trades(p)
    assert sorted(r.trade for r in trades.collect()) == [200.0, 500.0]
    c = portfolio.churn_ratio(trades, Settings()).first()
    assert abs(c.cr - 700 / 2150) < 1e-12 and abs(c.cr_adj - 200 / 2150) < 1e-12


def test_churn_is_capped_but_adjusted_churn_is_not(spark):
    p = _panel(spark, [("I", "A", 202001, 1.0, 100.0), ("I", "A", 202002, 100.0, 1.0)])
    c = portfolio.churn_ratio(portfolio.position_trades(p), Settings()).first()
    assert c.cr == 2.0 and c.cr_adj == 0.0


def test_previous_quarter_crosses_years(spark):
    p = _panel(spark, [("I", "A", 202004, 1.0, 1.0), ("I", "A", 202101, 1.0, 2.0)])
    assert portfolio.position_trades(p).count() == 1


def test_churn_moving_average_over_rows(spark):
    churn = spark.createDataFrame(
        [("I", q, cr, cr) for q, cr in [(201001, 0.1), (201003, 0.2), (201201, 0.3), (201202, 0.4), (201504, 0.5)]],
        "institution_id string, quarter int, cr double, cr_adj double",
    )
    out = [round(r.cr_ma, 12) for r in portfolio.churn_moving_average(churn, Settings()).orderBy("quarter").collect()]
    assert out == [0.1, 0.15, 0.2, 0.25, 0.35]


def test_streaks_and_horizon(spark):
    p = _panel(spark, [("I", "A", q, 1.0, 1.0) for q in (202203, 202204, 202301, 202303)])
    streak = portfolio.reporting_streaks(p).orderBy("quarter").collect()
    assert [r.consecutive_count for r in streak] == [1, 2, 3, 1]
    assert portfolio.longest_streak(portfolio.reporting_streaks(p)).first().max_consecutive == 3
    assert [r.horizon for r in portfolio.investment_horizon(p).orderBy("quarter").collect()] == [1, 2, 3, 1]


def test_screen_limits_are_strict(spark):
    base = dict(institution_id="I", quarter=202004, aum=11.0, homebias=0.0, homebias_norm=0.0, homebias_float=0.0,
                homebias_floatnorm=0.0, activeshare=0.5, cr=0.1, cr_adj=0.1, cr_ma=0.1, cr_adj_ma=0.1, n=20, n_dom=6,
                n_for=6, hhi=0.1, isglobal=1)
    variants = [dict(n_dom=5), dict(aum=10.0), dict(hhi=0.2), dict()]
    rows = []
    for k, change in enumerate(variants):
        r = dict(base, **change, institution_id=f"I{k}")
        rows.append(r)
    chars = spark.createDataFrame(rows)
    longest = spark.createDataFrame([(f"I{k}", 2) for k in range(4)], "institution_id string, max_consecutive long")
    directory = spark.createDataFrame(
        [(f"I{k}", "N", "US", "INM", "IA") for k in range(4)],
        "entity_id string, entity_proper_name string, iso_country string, entity_type string, entity_sub_type string",
    )
    out = portfolio.screen_institutions(chars, directory, longest, Settings()).collect()
    assert [r.institution_id for r in out] == ["I3"]


def test_reit_filters_treat_null_sic_differently(spark):
    own = spark.createDataFrame(
        [(c, 202004, "US") for c in ("R", "N", "O")], "company_id string, quarter int, sec_country string"
    )
    entities = spark.createDataFrame(
        [("R", "US", "6798"), ("N", "US", None), ("O", "US", "1000")],
        "entity_id string, iso_country string, primary_sic_code string",
    )
    countries = spark.createDataFrame([("US",)], "iso string")
    sec = {r.company_id for r in ownership.security_ownership_sample(own, entities, countries, Settings()).collect()}
    firm = {r.company_id for r in ownership.firm_ownership_ex_reit(own, entities, Settings()).collect()}
    assert sec == {"O"} and firm == {"N", "O"}


def test_firm_ownership_splits_a_us_hedge_fund_stake(spark):
    afh = spark.createDataFrame(
        [("I", "C", 202004, 0.1, "US", "DE", 3, "North America")],
        "institution_id string, company_id string, quarter int, io double, inst_country string, sec_country string, "
        "cat_institution int, inst_origin string",
    )
    r = ownership.firm_ownership(afh).first().asDict()
    for col in ("io", "io_for", "io_us", "io_for_us", "io_na", "io_for_na", "io_hf"):
        assert r[col] == 0.1, col
    for col in ("io_dom", "io_eu", "io_for_eu", "io_others", "io_for_others", "io_br", "io_pb", "io_ia", "io_lt"):
        assert r[col] == 0.0, col


def test_annual_sample_takes_the_last_available_quarter(spark):
    sample = spark.createDataFrame([("C", q, "US") for q in (202201, 202203)], "company_id string, quarter int, sec_country string")
    countries = spark.createDataFrame([("US", "DM")], "iso string, isem string")
    r = ownership.annual_firm_ownership(sample, countries).collect()
    assert len(r) == 1 and r[0].maxqtr == 202203 and r[0].market == "US" and r[0].year == 2022
