"""The declared schemas of the raw tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()


def _fields(nullable: bool = True, **column_types: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable)
        for name, data_type in column_types.items()
    ]


LOANS = StructType(
    _fields(
        loan_id=LONG,
        customer_id=TEXT,
        emp_title=TEXT,
        emp_length=TEXT,
        home_ownership=TEXT,
        annual_inc=DOUBLE,
        annual_inc_joint=DOUBLE,
        verification_status=TEXT,
        zip_code=TEXT,
        addr_state=TEXT,
        avg_cur_bal=DOUBLE,
        tot_cur_bal=DOUBLE,
        loan_status=TEXT,
        loan_amount=DOUBLE,
        state=TEXT,
        funded_amount=DOUBLE,
        term=TEXT,
        int_rate=DOUBLE,
        grade=LONG,
        issue_date=TEXT,
        pymnt_plan=BOOLEAN,
        loan_type=TEXT,
        purpose=TEXT,
        description=TEXT,
    )
)

LOAN_FEED = StructType(
    _fields(delivery_id=LONG, changed_at=TIME, received_at=TIME) + LOANS.fields
)

CSV_RECORDS = StructType(
    _fields(record_id=LONG, file_name=TEXT, line_no=INT, record_text=TEXT)
)

PASSENGERS = StructType(
    _fields(
        passenger_id=LONG,
        full_name=TEXT,
        deck_class=LONG,
        age=DOUBLE,
        party_size=LONG,
        ticket=TEXT,
        fare_paid=DOUBLE,
        cabin=TEXT,
        port=TEXT,
        insured=BOOLEAN,
    )
)

TITLES = StructType(
    _fields(
        show_id=LONG,
        title_type=TEXT,
        title=TEXT,
        director=TEXT,
        cast_list=TEXT,
        country=TEXT,
        date_added=TEXT,
        release_year=INT,
        rating=DOUBLE,
        duration=TEXT,
        description=TEXT,
    )
)

MOVIES = StructType(
    _fields(
        nullable=False,
        title=TEXT,
        director=TEXT,
        rating=FLOAT,
        release_year=INT,
        country_origin=TEXT,
    )
)

PERMITS = StructType(
    _fields(
        permit_id=LONG,
        permit_number=TEXT,
        permit_type_definition=TEXT,
        filed_date=TEXT,
        street_number=INT,
        street_number_suffix=TEXT,
        street_name=TEXT,
        unit_number=INT,
        unit_suffix=TEXT,
        description=TEXT,
        current_status=TEXT,
        structural_notification=TEXT,
        voluntary_soft_story_retrofit=TEXT,
        estimated_cost=DOUBLE,
        tidf_compliance=TEXT,
        existing_construction_type=TEXT,
        site_permit=TEXT,
        supervisor_district=INT,
        neighborhood=TEXT,
        zipcode=INT,
    )
)

FARES = StructType(
    _fields(
        ride_id=LONG,
        fare_amount=DOUBLE,
        pickup_datetime=TIME,
        pickup_longitude=DOUBLE,
        pickup_latitude=DOUBLE,
        dropoff_longitude=DOUBLE,
        dropoff_latitude=DOUBLE,
        passenger_count=INT,
    )
)

FLIGHTS = StructType(
    _fields(
        flight_no=INT,
        flight_year=INT,
        flight_month=INT,
        flight_day=INT,
        dep_time=INT,
        dep_delay=INT,
        arr_time=INT,
        arr_delay=INT,
        carrier=TEXT,
        tailnum=TEXT,
        origin=TEXT,
        dest=TEXT,
        air_time=INT,
        distance=INT,
    )
)

TAXI_TRIPS = StructType(
    _fields(
        vendor_code=INT,
        pickup_datetime=TIME,
        dropoff_datetime=TIME,
        store_and_fwd_flag=TEXT,
        pickup_zone=INT,
        dropoff_zone=INT,
        passenger_count=INT,
        trip_distance=DOUBLE,
        fare_amount=DOUBLE,
        tip_amount=DOUBLE,
        ehail_fee=DOUBLE,
        congestion_surcharge=DOUBLE,
        total_amount=DOUBLE,
        payment_type=INT,
    )
)

TABLES = {
    "loans": LOANS,
    "loan_feed": LOAN_FEED,
    "loan_csv": CSV_RECORDS,
    "passenger_csv": CSV_RECORDS,
    "titles": TITLES,
    "movies": MOVIES,
    "permits": PERMITS,
    "fares": FARES,
    "flights": FLIGHTS,
    "taxi_trips": TAXI_TRIPS,
}
