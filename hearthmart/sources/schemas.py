"""Schema definitions for the input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()


@dataclass(frozen=True)
class Layout:
    """A table's fields as (CSV header, column name, type), and its required (non-null) columns."""

    fields: tuple[tuple[str, str, DataType], ...]
    required: tuple[str, ...]

    @property
    def headers(self) -> list[str]:
        return [header for header, _, _ in self.fields]

    @property
    def columns(self) -> list[str]:
        return [name for _, name, _ in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for _, name, data_type in self.fields]
        )


# House fields, in source file order.
HOUSE_TEST_LAYOUT = Layout(
    fields=(
        ("Id", "house_id", BIGINT),
        ("MSSubClass", "ms_sub_class", INT),
        ("MSZoning", "ms_zoning", TEXT),
        ("LotFrontage", "lot_frontage", DOUBLE),
        ("LotArea", "lot_area", INT),
        ("Street", "street", TEXT),
        ("Alley", "alley", TEXT),
        ("LotShape", "lot_shape", TEXT),
        ("LandContour", "land_contour", TEXT),
        ("Utilities", "utilities", TEXT),
        ("LotConfig", "lot_config", TEXT),
        ("LandSlope", "land_slope", TEXT),
        ("Neighborhood", "neighborhood", TEXT),
        ("Condition1", "condition1", TEXT),
        ("Condition2", "condition2", TEXT),
        ("BldgType", "bldg_type", TEXT),
        ("HouseStyle", "house_style", TEXT),
        ("OverallQual", "overall_qual", INT),
        ("OverallCond", "overall_cond", INT),
        ("YearBuilt", "year_built", INT),
        ("YearRemodAdd", "year_remod_add", INT),
        ("RoofStyle", "roof_style", TEXT),
        ("RoofMatl", "roof_matl", TEXT),
        ("Exterior1st", "exterior1", TEXT),
        ("Exterior2nd", "exterior2", TEXT),
        ("MasVnrType", "mas_vnr_type", TEXT),
        ("MasVnrArea", "mas_vnr_area", DOUBLE),
        ("ExterQual", "exter_qual", TEXT),
        ("ExterCond", "exter_cond", TEXT),
        ("Foundation", "foundation", TEXT),
        ("BsmtQual", "bsmt_qual", TEXT),
        ("BsmtCond", "bsmt_cond", TEXT),
        ("BsmtExposure", "bsmt_exposure", TEXT),
        ("BsmtFinType1", "bsmt_fin_type1", TEXT),
        ("BsmtFinSF1", "bsmt_fin_sf1", INT),
        ("BsmtFinType2", "bsmt_fin_type2", TEXT),
        ("BsmtFinSF2", "bsmt_fin_sf2", INT),
        ("BsmtUnfSF", "bsmt_unf_sf", INT),
        ("TotalBsmtSF", "total_bsmt_sf", INT),
        ("Heating", "heating", TEXT),
        ("HeatingQC", "heating_qc", TEXT),
        ("CentralAir", "central_air", TEXT),
        ("Electrical", "electrical", TEXT),
        ("1stFlrSF", "first_flr_sf", INT),
        ("2ndFlrSF", "second_flr_sf", INT),
        ("LowQualFinSF", "low_qual_fin_sf", INT),
        ("GrLivArea", "gr_liv_area", INT),
        ("BsmtFullBath", "bsmt_full_bath", INT),
        ("BsmtHalfBath", "bsmt_half_bath", INT),
        ("FullBath", "full_bath", INT),
        ("HalfBath", "half_bath", INT),
        ("BedroomAbvGr", "bedroom_abv_gr", INT),
        ("KitchenAbvGr", "kitchen_abv_gr", INT),
        ("KitchenQual", "kitchen_qual", TEXT),
        ("TotRmsAbvGrd", "tot_rms_abv_grd", INT),
        ("Functional", "functional", TEXT),
        ("Fireplaces", "fireplaces", INT),
        ("FireplaceQu", "fireplace_qu", TEXT),
        ("GarageType", "garage_type", TEXT),
        ("GarageYrBlt", "garage_yr_blt", DOUBLE),
        ("GarageFinish", "garage_finish", TEXT),
        ("GarageCars", "garage_cars", INT),
        ("GarageArea", "garage_area", INT),
        ("GarageQual", "garage_qual", TEXT),
        ("GarageCond", "garage_cond", TEXT),
        ("PavedDrive", "paved_drive", TEXT),
        ("WoodDeckSF", "wood_deck_sf", INT),
        ("OpenPorchSF", "open_porch_sf", INT),
        ("EnclosedPorch", "enclosed_porch", INT),
        ("3SsnPorch", "three_ssn_porch", INT),
        ("ScreenPorch", "screen_porch", INT),
        ("PoolArea", "pool_area", INT),
        ("PoolQC", "pool_qc", TEXT),
        ("Fence", "fence", TEXT),
        ("MiscFeature", "misc_feature", TEXT),
        ("MiscVal", "misc_val", INT),
        ("MoSold", "mo_sold", INT),
        ("YrSold", "yr_sold", INT),
        ("SaleType", "sale_type", TEXT),
        ("SaleCondition", "sale_condition", TEXT),
    ),
    required=("house_id",),
)
HOUSE_TRAIN_LAYOUT = Layout(
    fields=(*HOUSE_TEST_LAYOUT.fields, ("SalePrice", "sale_price", DOUBLE)),
    required=("house_id", "sale_price"),
)

# Order line fields, in source file order. Dates and currency amounts are ingested as strings.
ORDER_LINES_LAYOUT = Layout(
    fields=(
        ("Row.ID", "row_id", BIGINT),
        ("Order.ID", "order_id", TEXT),
        ("Order.Date", "order_date", TEXT),
        ("Ship.Date", "ship_date", TEXT),
        ("Ship.Mode", "ship_mode", TEXT),
        ("Customer.ID", "customer_id", TEXT),
        ("Customer.Name", "customer_name", TEXT),
        ("Segment", "segment", TEXT),
        ("Postal.Code", "postal_code", INT),
        ("City", "city", TEXT),
        ("State", "state_name", TEXT),
        ("Country", "country", TEXT),
        ("Region", "region_name", TEXT),
        ("Market", "market", TEXT),
        ("Product.ID", "product_id", TEXT),
        ("Category", "category", TEXT),
        ("Sub.Category", "sub_category", TEXT),
        ("Product.Name", "product_name", TEXT),
        ("Sales", "sales_amount", TEXT),
        ("Quantity", "quantity", INT),
        ("Discount", "discount", DOUBLE),
        ("Profit", "profit_amount", TEXT),
        ("Shipping.Cost", "shipping_cost", DOUBLE),
        ("Order.Priority", "order_priority", TEXT),
    ),
    required=("row_id", "order_id"),
)

# Order return fields.
ORDER_RETURNS_LAYOUT = Layout(
    fields=(
        ("Order ID", "order_id", TEXT),
        ("Returned", "returned", TEXT),
        ("Region", "region_name", TEXT),
    ),
    required=("order_id",),
)

NEIGHBORHOOD_TIERS_LAYOUT = Layout(
    fields=(("Neighborhood", "neighborhood", TEXT), ("Tier", "tier", TEXT)),
    required=("neighborhood", "tier"),
)

TABLE_LAYOUTS = {
    "house_train": HOUSE_TRAIN_LAYOUT,
    "house_test": HOUSE_TEST_LAYOUT,
    "neighborhood_tiers": NEIGHBORHOOD_TIERS_LAYOUT,
    "order_lines": ORDER_LINES_LAYOUT,
    "order_returns": ORDER_RETURNS_LAYOUT,
}
