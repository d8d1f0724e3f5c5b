"""Column names of the flight feed, the airline registry and the airport table."""

AIRLINE = "icao_empresa_aerea"
FLIGHT_NUMBER = "numero_voo"
LINE_TYPE = "codigo_tipo_linha"
ORIGIN = "icao_aerodromo_origem"
DESTINATION = "icao_aerodromo_destino"
SCHEDULED_DEPARTURE = "partida_prevista"
ACTUAL_DEPARTURE = "partida_real"
SCHEDULED_ARRIVAL = "chegada_prevista"
ACTUAL_ARRIVAL = "chegada_real"
FLIGHT_STATUS = "situacao_voo"
REASON = "codigo_justificativa"
FLIGHT_MONTH = "flight_month"

ROUTE = (ORIGIN, DESTINATION)
CODES = (AIRLINE, ORIGIN, DESTINATION)
TIMES = (SCHEDULED_DEPARTURE, ACTUAL_DEPARTURE, SCHEDULED_ARRIVAL, ACTUAL_ARRIVAL)
SCHEDULED_TIMES = (SCHEDULED_DEPARTURE, SCHEDULED_ARRIVAL)
ACTUAL_TIMES = (ACTUAL_DEPARTURE, ACTUAL_ARRIVAL)
DEPARTURE_TIMES = (SCHEDULED_DEPARTURE, ACTUAL_DEPARTURE)
FLIGHT_FIELDS = (
    AIRLINE,
    FLIGHT_NUMBER,
    LINE_TYPE,
    *ROUTE,
    *TIMES,
    FLIGHT_STATUS,
    REASON,
)

# Natural key of a flight. Later records with the same key supersede earlier ones.
FLIGHT_KEY = (AIRLINE, FLIGHT_NUMBER, ORIGIN, SCHEDULED_DEPARTURE)
DELIVERY_ORDER = ("received_at", "record_id")

LEGAL_NAME = "razao_social"
CODE_PAIR = "icao_iata"
DECISION_DATE = "data_decisao_operacional"
LICENCE_END = "validade_operacional"

REGISTRY_FIELDS = (
    LEGAL_NAME,
    CODE_PAIR,
    "cnpj",
    "atividades_aereas",
    "endereco_sede",
    "telefone",
    "e_mail",
    "decisao_operacional",
    DECISION_DATE,
    LICENCE_END,
)
SENSITIVE_FIELDS = ("cnpj", "endereco_sede", "telefone", "e_mail")
EXPORT_ORDER = ("exported_at", "row_id")

AIRPORT_TEXT_FIELDS = ("iata", "name", "city", "county", "state", "country_iso")
COORDINATES = ("latitude", "longitude")
AIRPORT_FIELDS = ("icao", *AIRPORT_TEXT_FIELDS, *COORDINATES)
