"""String constants that appear in the warehouse's data."""

# Sources, in descending order of precedence.
HISTORY = "historico"
DAILY = "transacciones_diarias"
SOURCES = (HISTORY, DAILY)

# Line types.
SALE = "VENTA"
RETURN = "DEVOLUCION"
ADJUSTMENT = "AJUSTE"
LINE_TYPES = (SALE, RETURN, ADJUSTMENT)

# Placeholders for a missing customer, product name and category.
GUEST = "UNKNOWN"
NO_DESCRIPTION = "SIN_DESCRIPCION"
NO_CATEGORY = "SIN_CATEGORIA"

# Business categories.
CATEGORIES = ("Electronica", "Hogar", "Ropa", "Deportes", "Papeleria")

# Run statuses in the audit table.
STARTED = "INICIADO"
OK = "OK"
ERROR = "ERROR"
RUN_STATES = (STARTED, OK, ERROR)

# Reject reason for a sale with a zero or negative unit price.
UNPRICED_SALE = "precio_unitario_no_positivo_en_venta"
