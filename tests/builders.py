"""Small made-up input tables in the raw source layouts, with defaults for unlisted columns."""

import datetime as dt

WQP_SCHEMA = (
    "organization_identifier string, monitoring_location_identifier string, activity_identifier string, "
    "activity_type_code string, activity_media_name string, activity_start_date date, activity_start_time string, "
    "activity_start_time_zone string, characteristic_name string, result_sample_fraction_text string, "
    "result_measure_value string, result_measure_unit_code string, detection_limit_value double, "
    "detection_limit_unit string, result_comment string, retrieved_at timestamp_ntz")
WQP_DEFAULTS = dict(
    organization_identifier="ST_WQX", monitoring_location_identifier="ST_WQX-AA-01", activity_identifier="A1",
    activity_type_code="Sample-Routine", activity_media_name="Water", activity_start_date=dt.date(2000, 1, 5),
    activity_start_time="10:00:00", activity_start_time_zone="CST", characteristic_name="Phosphorus",
    result_sample_fraction_text="Total", result_measure_value="1.0", result_measure_unit_code="mg/l",
    detection_limit_value=None, detection_limit_unit=None, result_comment=None,
    retrieved_at=dt.datetime(2000, 2, 1, 0, 0, 0))

NWIS_SCHEMA = ("agency_cd string, site_no string, sample_dt date, sample_tm string, sample_start_time_datum_cd string, "
               "medium_cd string, parm_cd int, remark_cd string, result_va double, retrieved_at timestamp_ntz")
NWIS_DEFAULTS = dict(agency_cd="USGS", site_no="03000000", sample_dt=dt.date(2000, 1, 5), sample_tm="10:00",
                     sample_start_time_datum_cd="CST", medium_cd="WS", parm_cd=665, remark_cd=None, result_va=1.0,
                     retrieved_at=dt.datetime(2000, 2, 1))

SITES_SCHEMA = ("station_code string, sampler_office string, stream_name string, location string, pesticide string, "
                "chlorophyll string, lat_dd double, long_dd double, topo_map_name string, usgs_code string, auid string, "
                "huc8 string, huc10 string, usgs_gage string, drain_area_sq_mi double")
SITES_DEFAULTS = dict(station_code="AA-01", sampler_office="X", stream_name="Made-up Creek", location="At Nowhere",
                      pesticide=None, chlorophyll=None, lat_dd=40.0, long_dd=-89.0, topo_map_name="T", usgs_code="03000000",
                      auid="ST_AA-01", huc8="7120001", huc10="712000101", usgs_gage="03000000", drain_area_sq_mi=100.0)

CROSSWALK_SCHEMA = "parm_cd int, characteristic_name string, sample_fraction string, measure_unit string"

NETWORK_SCHEMA = ("gage_id string, river string, location string, scale_factor double, upstream_gage string, "
                  "nested boolean")

DAILY_SCHEMA = ("site_no string, obs_date date, flow_cfs double, flow_cd string, no3_mg_per_l double, "
                "total_p_mg_per_l double")

COMPONENT_SCHEMA = ("site_no string, parameter_cd string, yr_start int, yr_end int, iboot int, f_tc double, "
                    "f_cqtc double, f_qtc double, c_tc double, c_cqtc double, c_qtc double")


def _frame(spark, schema, defaults, rows):
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    data = [tuple({**defaults, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def wqp(spark, *rows):
    return _frame(spark, WQP_SCHEMA, WQP_DEFAULTS, rows)


def nwis(spark, *rows):
    return _frame(spark, NWIS_SCHEMA, NWIS_DEFAULTS, rows)


def sites(spark, *rows):
    return _frame(spark, SITES_SCHEMA, SITES_DEFAULTS, rows or [{}])


def crosswalk(spark, *rows):
    return spark.createDataFrame(list(rows), CROSSWALK_SCHEMA)


def network(spark, *rows):
    return spark.createDataFrame(list(rows), NETWORK_SCHEMA)
