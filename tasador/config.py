"""Default parameters of the listing jobs.

Every threshold, weight, word list and piece of wording the jobs use lives
here, so a team can tune a market without touching the jobs themselves.
Functions take these as keyword defaults.
"""
from __future__ import annotations

# Localities the market is tagged with, in priority order: the first one
# found in a listing's location and title wins.
DEFAULT_LOCALITIES = ("usaquen", "suba", "chapinero")

# Localities inside the buying corridor; the others are valued but never
# proposed.
TARGET_LOCALITIES = ("chapinero", "usaquen")

# Candidate thresholds.
MAX_PRICE = 500_000_000
MIN_DISCOUNT = 0.12
MIN_SCORE = 60
MIN_COMPARABLES = 5

# Plausibility bounds of the comparable market (inclusive).
MIN_AREA_M2 = 25
MAX_AREA_M2 = 250
MIN_PRICE_M2 = 2_000_000
MAX_PRICE_M2 = 30_000_000

# A comparable's area must lie within these fractions of the subject's area.
AREA_BAND = (0.70, 1.30)

# Opportunity phrases and their weights, in reporting order; the keyword
# score is their sum, capped.
OPPORTUNITY_PHRASES = (
    ("para remodelar", 12),
    ("remodelar", 9),
    ("precio negociable", 8),
    ("negociable", 5),
    ("venta urgente", 10),
    ("oportunidad", 6),
    ("remate", 4),
    ("sucesion", 3),
)
KEYWORD_SCORE_CAP = 20

# Normalised words read as yes and as no in amenity fields.
YES_WORDS = ("si", "s", "yes", "true", "1")
NO_WORDS = ("no", "n", "false", "0")

# Micro-zones where a three-bedroom flat is the right product (two elsewhere).
THREE_BEDROOM_ZONES = ("santa barbara", "santa ana")

# Building-age phrases (normalised text): any of the first list marks a
# suitable age; otherwise any of the second marks an unsuitable one.
AGE_OK_TERMS = ("menor", "1 ano", "1 a 5", "0 y 5", "5 a 10", "5 y 10", "10 a 20", "10 y 20")
AGE_BAD_TERMS = ("mas de 30",)

# Points awarded for unknown parking: none, so a missing count is not rewarded.
PARKING_UNKNOWN_POINTS = 0.0

# Confidence tiers by comparable count: (lowest count, label).
CONFIDENCE_TIERS = ((10, "alta"), (5, "media"), (1, "baja"))

# Digest and messaging.
BRAND = "Digest"
MAX_MESSAGE_CHARS = 4000
CARD_TITLE_CHARS = 80
NO_TITLE = "Sin titulo"
HISTORY_CAP = 2000
REPORT_TOP_K = 5
REPORT_TITLE_CHARS = 100
# Default bot token masked in stored delivery errors (a placeholder, not a real credential).
DEFAULT_SECRET = "7000000000:AAHdemoTokenNotReal_x9Qw"

# Bot commands, tested as prefixes of the trimmed message text.
COMMANDS = (("/start", "start"), ("/stop", "stop"), ("/help", "help"))

HELP_TEXT = (
    "{brand}: una lista diaria de viviendas en venta, de menor a mayor precio por metro.\n"
    "Escribe /start para entrar en la lista, /stop para salir de ella o /help para leer esto otra vez."
)
GREETING_TEXT = "Bienvenida, {name}: desde hoy te llega {brand}.\n\n{help}"
GOODBYE_TEXT = "Ya no te enviaremos la lista. Con /start vuelves a entrar."

# Result pages a crawl of one search may fetch, and the embedded-records markers.
PAGE_SUFFIX = "/pagina"
EMBEDDED_MARKER = "initialResults"
EMBEDDED_DELIMITER = '{\\"contactPhone\\"'
ZONE_PATTERN = r"/bogota/([a-z-]+)"
DEFAULT_ZONE = "zona"

# Detail-page labels (trimmed, lowercased, accents kept) and the raw field
# each one fills.
DETAIL_LABELS = {
    "precio": "price",
    "habitaciones": "bedrooms",
    "banos": "bathrooms",
    "baños": "bathrooms",
    "area construida": "area",
    "área construida": "area",
    "area": "area",
    "área": "area",
    "estrato": "stratum",
    "administracion": "admin_fee",
    "administración": "admin_fee",
    "antiguedad": "age_text",
    "antigüedad": "age_text",
    "ubicacion": "location",
    "ubicación": "location",
    "parqueaderos": "parking",
    "piso": "floor",
    "ascensor": "elevator",
}

# Fixed wording of the digest: header lines, card lines and the notice sent
# when a batch has nothing new. ``{name}`` marks where a value goes.
DIGEST_WORDING = {
    "header": (
        "🏠 <b>{brand} · {batch}</b>\n"
        "<b>{count}</b> propiedades nuevas · ordenadas por valor/m² ↑\n"
        "Mediana: <b>{median}/m²</b> · P25: <b>{p25}/m²</b>"
    ),
    "card_head": "<b>#{rank}</b> · <b>{price_m2}/m²</b>",
    "card_facts": "💰 {price} · 📐 {area} · 🛏 {bedrooms}h · 🚿 {bathrooms}b",
    "card_link": '<a href="{link}">Ver propiedad</a>',
    "notice": "🏠 <b>{brand} {batch}</b>\nNo hay propiedades nuevas hoy.",
}

# The purchase criteria as the report names them, and the heading under which
# it lists those of each status.
CRITERIA_NAMES = {
    "location": "zona buscada", "parking": "garaje", "bedrooms": "número de alcobas", "age": "edad del edificio",
    "elevator": "ascensor", "floor": "altura del piso", "admin": "cuota de administración", "exterior": "fachada exterior",
    "view": "vista",
}
STATUS_HEADINGS = {"met": "A favor", "acceptable": "Pasable", "unmet": "En contra", "pending": "Sin datos"}

# Report wording, as plain text; a line whose value is missing is left out.
REPORT_WORDING = {
    "header": "{brand}: {count} viviendas por debajo de su mercado",
    "footer": "Estimación hecha con precios de oferta. Antes de comprar, visita la vivienda y revisa sus papeles.",
    "no_title": "(anuncio sin título)",
    "lines": (
        "{rank}) {locality}, {score} puntos de 100",
        "{title}",
        "Piden {price} por {area} m², a {price_m2} el metro",
        "{discount} menos que {count} viviendas parecidas (confianza {confidence})",
        "Reventa posible {arv}, diferencia {margin}",
        "El anuncio dice: {signals}",
    ),
}
