"""First-match rule lists, turned into ``CASE WHEN`` chains.

Each rule set is configuration: a list of ``(pattern, value)`` pairs applied in
order, the first matching pattern winning.  Patterns are regular expressions
matched as unanchored, case-insensitive (Unicode) and accent-sensitive
substrings, so ``matricula`` does not match ``matrícula``.  A null input matches
no pattern and takes the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col

Rule = tuple[str, object]


def matches(c: ColumnOrName, pattern: str, case_insensitive: bool = True) -> Column:
    """Unanchored regex match; null for null input."""
    flags = "(?iu)" if case_insensitive else ""
    return _col(c).rlike(flags + pattern)


def matches_any(c: ColumnOrName, keywords: Sequence[str], case_insensitive: bool = True) -> Column:
    """Substring match against any of the literal keywords."""
    pattern = "|".join(r"\Q" + k + r"\E" for k in keywords)
    return matches(c, pattern, case_insensitive)


def classify(c: ColumnOrName, rules: Sequence[Rule], default: object = None,
             case_insensitive: bool = True) -> Column:
    """``when(rlike(p1), v1).when(rlike(p2), v2)...otherwise(default)``."""
    expr = None
    for pattern, value in rules:
        cond = F.coalesce(matches(c, pattern, case_insensitive), F.lit(False))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def classify_exact(c: ColumnOrName, rules: Sequence[tuple[Sequence[str], object]],
                   default: Column | object = None) -> Column:
    """First rule whose value list contains ``c`` exactly (case- and accent-sensitive)."""
    c = _col(c)
    expr = None
    for values, result in rules:
        cond = F.coalesce(c.isin(list(values)), F.lit(False))
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    otherwise = default if isinstance(default, Column) else F.lit(default)
    return otherwise if expr is None else expr.otherwise(otherwise)


# ---------------------------------------------------------------------------
# Dialer mailing lists: list name -> professional area, campaign/list -> list type.
# ---------------------------------------------------------------------------
LIST_AREA_RULES: list[Rule] = [
    ("mental|psicologia", "Psicologia"),
    ("multi", "Multi"),
    ("fisio", "Fisioterapia"),
    ("enf", "Enfermagem"),
    ("medic", "Medicina"),
    ("nutri", "Nutrição"),
    ("vet", "Veterinária"),
    ("ped", "Pediatria"),
    ("psiquia", "Psiquiatria"),
]
LIST_AREA_DEFAULT = "Outras Áreas"

# Campaign ids (exact text) that fix the list type before the list name is read.
LIST_TYPE_CAMPAIGNS = [("1690", "Chamada_manual"), ("1553", "receptivoWay")]
LIST_TYPE_RULES: list[Rule] = [
    ("legado", "legado"),
    ("evento", "evento"),
    ("cancel", "cancelados"),
    ("inativ", "inativa"),
    ("ativ", "ativa"),
    ("material", "Material Rico"),
    ("leads", "Base Leads"),
    ("carri", "Carrinho"),
]


def list_area(tablename: ColumnOrName) -> Column:
    return classify(tablename, LIST_AREA_RULES, LIST_AREA_DEFAULT)


def list_type(campaign: ColumnOrName, tablename: ColumnOrName) -> Column:
    camp = _col(campaign)
    expr = None
    for code, value in LIST_TYPE_CAMPAIGNS:
        cond = F.coalesce(camp == F.lit(code), F.lit(False))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(classify(tablename, LIST_TYPE_RULES, None))


# ---------------------------------------------------------------------------
# Call outcomes: waiting days before the next call, and return status.
# ---------------------------------------------------------------------------
CALL_COOLDOWN_RULES: list[Rule] = [
    ("agendado|outra plataforma", 0),
    ("nao localizado|bolsa gratuita", 15),
    ("matricula|financeiro|outra formacao|curso de interesse|outra ies|analise de disciplinas|metodologia", 30),
    ("ligacao falhando|ligacao caiu|sem audio|nao informou|nao atende|apresentacao|metodo pagamento|intresse em evento", 7),
    ("inadimplente", 60),
    ("semestre|nao quer EAD|sem tempo|sem interesse", 180),
]
CALL_COOLDOWN_DEFAULT = 0
CALL_NEVER_RETURN = "badnumber|fora do publico|nao acionar|desconhece|numero errado|sem afinidade|sem interesse"
CALL_NEVER_RETURN_LABEL = "Não retornar"
RETURN_LABEL = "retornar"


def call_cooldown_days(outcome: ColumnOrName) -> Column:
    return classify(outcome, CALL_COOLDOWN_RULES, CALL_COOLDOWN_DEFAULT).cast("int")


def call_return_status(outcome: ColumnOrName) -> Column:
    return classify(outcome, [(CALL_NEVER_RETURN, CALL_NEVER_RETURN_LABEL)], RETURN_LABEL)


# ---------------------------------------------------------------------------
# Chat tags: waiting days and return status.  The literal list keeps the
# trailing empty alternative of its second rule, which matches every non-null
# value; the corrected list drops it.
# ---------------------------------------------------------------------------
CHAT_COOLDOWN_RULES_LITERAL: list[Rule] = [
    ("^$", 0),
    ("final de semana|transferencia|parou de interagir|abandono|tag|", 0),
    ("automatica|sem tag|metodo de pagamento|evento|bolsa gratuita", 15),
    ("semestre|sem interesse|sem tempo|analise de disciplinas", 180),
    ("matricula|aluno|financeiro|curso|metodologia|outra IES", 30),
    ("parou de responder|negociacao", 7),
]
CHAT_COOLDOWN_RULES_CORRECTED: list[Rule] = [
    ("^$", 0),
    ("final de semana|transferencia|parou de interagir|abandono|tag", 0),
    ("automatica|sem tag|metodo de pagamento|evento|bolsa gratuita", 15),
    ("semestre|sem interesse|sem tempo|analise de disciplinas", 180),
    ("matricula|aluno|financeiro|curso|metodologia|outra IES", 30),
    ("parou de responder|negociacao", 7),
]
CHAT_COOLDOWN_DEFAULT = 10
CHAT_NEVER_RETURN = "numero errado|nao acionar|não relacionado|rel|fora do publico|engano"
CHAT_NEVER_RETURN_LABEL = "Não_Retorno"


def chat_cooldown_days(tags: ColumnOrName, literal: bool = True) -> Column:
    rules = CHAT_COOLDOWN_RULES_LITERAL if literal else CHAT_COOLDOWN_RULES_CORRECTED
    return classify(tags, rules, CHAT_COOLDOWN_DEFAULT).cast("int")


def chat_return_status(tags: ColumnOrName) -> Column:
    return classify(tags, [(CHAT_NEVER_RETURN, CHAT_NEVER_RETURN_LABEL)], RETURN_LABEL)


# ---------------------------------------------------------------------------
# Contact-history block lists: failure and refusal outcomes.
# ---------------------------------------------------------------------------
CALL_FAILURE = "BadNumber|Badline_qtd|CancelDial|NoAnswer"
CALL_REFUSAL = ("acionar|improdutivo caixa postal nao atende|hsm|afinidade|desconhece|"
                "improdutivo numero errado|recusa")
CHAT_FAILURE = "automatica|relacionado|cae"
CHAT_REFUSAL = "recusa|acionar|interesse|errado"

# Applicant outcomes that mean "do not contact", collapsed into one label.
DO_NOT_CONTACT = ("matricula|recusa|nao acionar|sem interesse|inadimplente|ja e aluno|"
                  "telefone incorreto|sem afinidade")
DO_NOT_CONTACT_LABEL = "Não_acionar"


def mark_do_not_contact(tag: ColumnOrName) -> Column:
    c = _col(tag)
    return F.when(F.coalesce(matches(c, DO_NOT_CONTACT), F.lit(False)),
                  F.lit(DO_NOT_CONTACT_LABEL)).otherwise(c)


# ---------------------------------------------------------------------------
# Sales channel from the seller code (case-sensitive).
# ---------------------------------------------------------------------------
INBOUND_SELLERS_REPORT = ["9186", "9323", "9326", "9325"]
INBOUND_PREFIXES_CLEANER = ["90", "93"]


def sales_channel(seller: ColumnOrName, variant: str = "report") -> Column:
    s = _col(seller)
    if variant == "report":
        inbound = s.isin(INBOUND_SELLERS_REPORT)
    elif variant == "cleaner":
        inbound = F.left(s, F.lit(2)).isin(INBOUND_PREFIXES_CLEANER)
    else:
        raise ValueError(f"unknown channel variant {variant!r}")
    return (F.when(s.isNull(), F.lit("eCommerce"))
            .when(s.startswith("8"), F.lit("Representantes"))
            .when(inbound, F.lit("Receptivo"))
            .when(s.startswith("R"), F.lit("Renovacao"))
            .otherwise(F.lit("Call Center")))


# ---------------------------------------------------------------------------
# Product area from the catalogue area and the short program name.
# ---------------------------------------------------------------------------
MEDICINE_PROGRAMS = ["PROURGEM", "PROENDÓCRINO", "PRO-UROLOGIA", "PROTERAPÊUTICA"]
PRODUCT_AREA_REPORT_EXACT = [
    (MEDICINE_PROGRAMS, "Medicina"),
    (["PROEMED", "PRORN", "PRONEUROPED"], "Pediatria"),
    (["PROPSIQ", "PROPSICOMED"], "Psiquiatria"),
    (["PROMEVET"], "Veterinária"),
    (["PRONUTRI"], "Nutrição"),
]
PRODUCT_AREA_REPORT_PATTERNS: list[Rule] = [("PROENF", "Enfermagem"), ("PROFISIO", "Fisioterapia")]
PRODUCT_AREA_REPORT_LAST = [(["PRONEUROPSI", "PROPSICO", "PROCOGNITIVA"], "Psicologia")]
PRODUCT_AREA_REPORT_DEFAULT = "Outras Áreas"

PRODUCT_AREA_CLEANER_EXACT = [
    (MEDICINE_PROGRAMS, "Medicina"),
    (["PROMEVET"], "Veterinária"),
    (["PROENF-URG"], "Enfermagem"),
    (["PROFISIO/NEURO", "PROFISIO/TRAUMA"], "Fisioterapia"),
]


def product_area(name: ColumnOrName, catalog_area: ColumnOrName, variant: str = "report") -> Column:
    n, a = _col(name), _col(catalog_area)
    if variant == "report":
        # exact names first, then the two name patterns, then the last exact list
        by_name = classify_exact(n, PRODUCT_AREA_REPORT_EXACT,
                                 classify(n, PRODUCT_AREA_REPORT_PATTERNS, None))
        fallback = classify_exact(n, PRODUCT_AREA_REPORT_LAST, PRODUCT_AREA_REPORT_DEFAULT)
        by_name = F.coalesce(by_name, fallback)
        return (F.when(F.coalesce(matches(a, "mental"), F.lit(False)), F.lit("Psicologia"))
                .when(a.isNotNull(), a).otherwise(by_name))
    if variant == "cleaner":
        return F.coalesce(a, classify_exact(n, PRODUCT_AREA_CLEANER_EXACT, None))
    raise ValueError(f"unknown product area variant {variant!r}")


# Program spelling aliases used by the lead cleaner (exact match).
PROGRAM_ALIASES = {
    "PROENDÓCRINO": "PROENDOCRINO",
    "PROENF-URG": "PROENF/URG",
    "PROFISIO/NEURO": "PROFISIO/NEF",
    "PROFISIO/TRAUMA": "PROFISIO/TO",
    "PROMEVET": "PROMEVET/PA",
    "PROTERAPÊUTICA": "PROTERAPEUTICA",
    "PROURGEM": "PROURGEN",
    "PRO-UROLOGIA": "PROUROLOGIA",
}


def canonical_program(name: ColumnOrName) -> Column:
    n = _col(name)
    alias_map = F.create_map(*[F.lit(x) for kv in PROGRAM_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(alias_map, n), n)


def business_unit(product_type: ColumnOrName) -> Column:
    t = _col(product_type)
    return F.when(F.coalesce(t == "C", F.lit(False)), F.lit("ARTMED360")).otherwise(F.lit("SECAD"))


# Abandoned-cart program (accent-folded, upper-cased) -> area; case-sensitive on folded text.
CART_PROGRAM_AREA_RULES: list[Rule] = [
    (r"PRONEUROPSI|PROAPSI|PROCOGNITIVA|PROPSICO", "Psicologia"),
    (r"PROPSICOMED|PROPSIQ", "Psiquiatria"),
    (r"PROEMPED|PRONEUROPED|PROPED|PRORN|PROTIPED", "Pediatria"),
    (r"PROENF/APS|PROENF/SMN|PROENF/TI|PROENF-URG", "Enfermagem"),
    (r"PROFISIO/TRAUMA|PROFISIO/TO\+|PROFISIO/TIA|PROFISIO/PED|PROFISIO/NEURO|PROFISIO/ESP|PROFISIO/CARDIO", "Fisioterapia"),
    (r"PROPALIATIVO", "Multi"),
    (r"PRONUTRI", "Nutrição"),
    (r"PROMEVET", "Veterinária"),
    (r"PROACI|PROAGO|PROAMI|PROANESTESIA|PROATO|PROCARDIOL|PROCLIM|PROENDOCRINO|PROENDOGASTRO|PROGER|PROMEDE|PROMEF|PRONEURO|PRO-ORL|PRORAD|PROTERAPEUTICA|PROURGEM", "Medicina"),
]
CART_PROGRAM_AREA_DEFAULT = "Não identificado"


def cart_program_area(folded_program: ColumnOrName) -> Column:
    return classify(folded_program, CART_PROGRAM_AREA_RULES, CART_PROGRAM_AREA_DEFAULT,
                    case_insensitive=False)


# ---------------------------------------------------------------------------
# Applicants: institution codes, campaigns, admission modes and status.
# ---------------------------------------------------------------------------
INSTITUTIONS = {"14": "PUCPR", "11": "UCS", "19": "FAESA", "22": "UNIVALI",
                "34": "UNISAGRADO", "43": "EADUNISINOS"}
INSTITUTION_CAMPAIGNS = {"PUCPR": 1679, "EADUNISINOS": 1680, "FAESA": 1681, "UCS": 1681,
                         "UNISAGRADO": 1681, "UNIVALI": 1681}


def decode_institution(code: ColumnOrName) -> Column:
    m = F.create_map(*[F.lit(x) for kv in INSTITUTIONS.items() for x in kv])
    return F.try_element_at(m, _col(code))


def institution_campaign(ies: ColumnOrName) -> Column:
    m = F.create_map(*[F.lit(x) for kv in INSTITUTION_CAMPAIGNS.items() for x in kv])
    return F.try_element_at(m, _col(ies)).cast("int")


def decode_admission_mode(mode: ColumnOrName) -> Column:
    m = _col(mode)

    def eq(v):
        return F.coalesce(m == F.lit(v), F.lit(False))

    def has(p):
        return F.coalesce(matches(m, p), F.lit(False))

    return (F.when(eq("75"), F.lit("PROUNI"))
            .when(eq("Posgraduacao"), F.lit("PosGraduação"))
            .when(eq("8"), F.lit("Transferencia Interna"))
            .when(has("TransferenciaInterna|TransferênciaInterna"), F.lit("Transferencia Interna"))
            .when(eq("100"), F.lit("ENEM"))
            .when(eq("9"), F.lit("Transferencia"))
            .when(eq("A360 - FIN"), F.lit("Artmed360 - Padrão - ONLINE"))
            .when(eq("74"), F.lit("Vestibular online"))
            .when(has("Vestibular"), F.lit("Vestibular online"))
            .when(eq("A360-FI"), F.lit("FORMA DE INGRESSO ONLINE"))
            .when(eq("001"), F.lit("Teste Forma Ingresso"))
            .when(eq("11"), F.lit("2º Graduação(Ex Aluno)"))
            .when(eq("11-1"), F.lit("2º Graduação"))
            .otherwise(m))


def normalize_status(status: ColumnOrName) -> Column:
    s = _col(status)
    return F.when(F.coalesce(s == "Desclassificado", F.lit(False)), F.lit("Inscrito")).otherwise(s)


# The sales report's order puts PROPSICOMED under Psiquiatria; the cart rules match PROPSICO first.
CART_PROGRAM_AREA_RULES_REPORT_ORDER: list[Rule] = [CART_PROGRAM_AREA_RULES[1], CART_PROGRAM_AREA_RULES[0],
                                                    *CART_PROGRAM_AREA_RULES[2:]]


def cart_program_area_ordered(folded_program: ColumnOrName, order: str = "cart") -> Column:
    """Cart area with the cart's own rule order (``cart``) or the sales report's (``report``)."""
    rules = CART_PROGRAM_AREA_RULES if order == "cart" else CART_PROGRAM_AREA_RULES_REPORT_ORDER
    return classify(folded_program, rules, CART_PROGRAM_AREA_DEFAULT, case_insensitive=False)
