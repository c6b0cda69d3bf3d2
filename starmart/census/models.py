"""Census field definitions, the two star schema models, file formats and code lists."""

from starmart.model import Dimension, Field, StarModel, make_fields
from starmart.operators.history import Timeline
from starmart.sources.delimited import TextFormat

SCHOOL_ID = "co_entidade"
CENSUS_YEAR = "nu_ano_censo"
SCHOOL_ID_FIELD = Field(SCHOOL_ID, "bigint")
SCHOOL_NAME_FIELD = Field("no_entidade", "string")

# A school may submit several reports per year. Keep the latest; the highest record id breaks ties.
SCHOOL_YEARS = Timeline(SCHOOL_ID, CENSUS_YEAR, order_by=("reported_at", "record_id"))

# Census column prefixes: tp_ for categories, in_ for flags, nu_ and qt_ for counts.
INFRASTRUCTURE_CODES = (
    "tp_dependencia",
    "tp_localizacao",
    "in_energia_inexistente",
    "in_esgoto_inexistente",
    "in_biblioteca",
    "in_refeitorio",
    "in_computador",
    "in_internet",
)
INFRASTRUCTURE_MEASURES = (
    "nu_salas_existentes",
    "nu_salas_utilizadas",
    "nu_computador",
    "nu_comp_administrativo",
    "nu_comp_aluno",
    "nu_funcionarios",
)
ENROLMENT_CODES = (
    "tp_dependencia",
    "tp_localizacao",
    "in_agua_potavel",
    "in_energia_inexistente",
    "in_esgoto_inexistente",
    "in_banheiro",
    "in_biblioteca",
    "in_refeitorio",
    "in_computador",
    "in_internet",
    "in_equip_nenhum",
)
ENROLMENT_MEASURES = (
    "qt_doc_bas",
    "qt_doc_inf",
    "qt_doc_fund",
    "qt_doc_med",
    "qt_mat_bas",
    "qt_mat_inf",
    "qt_mat_fund",
    "qt_mat_med",
    "qt_mat_bas_nd",
    "qt_mat_bas_branca",
    "qt_mat_bas_preta",
    "qt_mat_bas_parda",
    "qt_mat_bas_amarela",
    "qt_mat_bas_indigena",
)

CATEGORY_COLUMNS = tuple(
    name for name in INFRASTRUCTURE_CODES if name.startswith("tp_")
)
FACILITY_FLAGS = tuple(name for name in INFRASTRUCTURE_CODES if name.startswith("in_"))
# Column suffixes for teacher (qt_doc_) and student (qt_mat_) counts. Stages are total, early
# childhood, primary and secondary education. Races are declared colour or race ('nd' = undeclared).
STAGES = ("bas", "inf", "fund", "med")
RACES = ("nd", "branca", "preta", "parda", "amarela", "indigena")

LOCATION = Dimension(
    "dim_local", make_fields("int", ("co_uf", "co_municipio", "co_regiao"))
)
NAMED_LOCATION = Dimension(
    "dim_local",
    make_fields("string", ("no_uf", "sg_uf", "co_uf", "no_municipio", "co_municipio")),
)

INFRASTRUCTURE = StarModel(
    dimensions=(LOCATION, *map(Dimension.of_code, INFRASTRUCTURE_CODES)),
    fact_columns=make_fields("int", (CENSUS_YEAR, *INFRASTRUCTURE_MEASURES)),
    partition_by=CENSUS_YEAR,
)
ENROLMENT = StarModel(
    dimensions=(NAMED_LOCATION, *map(Dimension.of_code, ENROLMENT_CODES)),
    fact_columns=make_fields("int", (*ENROLMENT_MEASURES, CENSUS_YEAR)),
    partition_by=CENSUS_YEAR,
)

# Source file conventions: the member to extract from yearly archives, and each file type's format.
SCHOOLS_ARCHIVE_MEMBER = "ESCOLAS.CSV"
DEFAULT_YEAR = 2021
INFRASTRUCTURE_FORMAT = TextFormat("|", "latin1")
ENROLMENT_FORMAT = TextFormat(";", "latin1")
ENROLMENT_SUFFIX = ".csv"

# Labels for the documented code values.
DEPENDENCY_LABELS = {1: "Federal", 2: "State", 3: "Municipal", 4: "Private"}
LOCATION_TYPE_LABELS = {1: "Urban", 2: "Rural"}
# Facility -> (flag column, value meaning present). Two flags are inverted and indicate absence.
FACILITIES = {
    "electricity": ("in_energia_inexistente", 0),
    "sewage": ("in_esgoto_inexistente", 0),
    "library": ("in_biblioteca", 1),
    "cafeteria": ("in_refeitorio", 1),
    "computers": ("in_computador", 1),
    "internet": ("in_internet", 1),
}
