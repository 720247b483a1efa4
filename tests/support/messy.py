"""Generate a small synthetic dataset with as many edge cases as the table schemas allow.

Values are drawn from narrow ranges, so ties, duplicates and overlaps are common. Every nullable
column is sometimes null, stored rows are as dirty as pending requests, and their sequence numbers
interleave.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from vitrina.schema import domains

MICROS_PER_HOUR = 3_600_000_000
MUSEUM_NAMES = [
    "Museo de Arte",
    "CUARTEL viejo",
    "Casa del Árte",
    "Museo de Arte",
    "Otro",
    "Vacío",
]
TITLES = [
    "Niña",
    "nina",
    " NIÑA\t",
    "Niña",
    "",
    " ",
    'a,"b"\\\r\n😀',
    "Sol",
    "sol",
    "x" * 251,
]
PERIODS = ["1901", " +17 ", "-5", "1.5", "c. 1900", "1234567890", "12\n", "١٢", ""]

# Deliberately malformed or unexpectedly structured JSON.
EDGE_CASE_DEGREES = [
    "",
    "null",
    " [ ] ",
    "[] x",
    "[]]",
    "[],[]",
    "[1,]",
    "[NaN]",
    "[{'titulo': 'a'}]",
    '{"titulo": "a", "ano": "2001-1-1", "especialidad": "b"}',
    '[null, 7, "curso", [{"titulo": "a"}], {}]',
    '["{\\"titulo\\": \\"a\\"}"]',
    '[{"titulo": "a", "titulo": "{\\u00f1", "ano": "2001-1-1", "especialidad": 5}]',
]
DEGREE_DATES = ["2001-02-03", "1999-1-2", "2026-06-30"]
EDGE_CASE_DEGREE_DATES = [
    "2026-07-01",
    "2001-02-30",
    "2001",
    "2001-01-01 ",
    "0000-01-01",
    "01/02/2003",
]


def generate_messy_tables(seed):
    factory = _RowFactory(seed)
    tables = {
        "museo": [factory.museum(n, name) for n, name in enumerate(MUSEUM_NAMES, 1)]
    }
    for name, count, make_row in [
        ("ticket", 500, factory.ticket),
        ("solicitud_ticket", 300, factory.ticket_request),
        ("evento", 260, factory.event),
        ("obra", 70, factory.work),
        ("empleado_profesional", 120, factory.employee),
        ("estructura", 260, factory.node),
        ("coleccion_permanente", 120, factory.collection),
        ("sala_exposicion", 24, factory.room),
        ("historico_empleado", 140, factory.stint),
        ("historico_obra_movimiento", 360, factory.placement),
        ("historico_mantenimiento_realizado", 240, factory.maintenance),
    ]:
        tables[name] = factory.rows[name] = []
        for row_number in range(1, count + 1):
            tables[name].append(make_row(row_number))
    for name in ("solicitud_ticket", "historico_mantenimiento_realizado"):
        tables[name] += factory.sample(tables[name], 30)
    shuffled = {name: factory.sample(rows, len(rows)) for name, rows in tables.items()}
    extra_specs = [
        ("idioma", 26, factory.language),
        ("resumen_hist", 30, factory.note),
        ("asignacion_mensual", 200, factory.assignment),
        ("sala_coleccion", 240, factory.room_link),
    ]
    return shuffled | {
        name: [*map(make_row, range(1, count + 1))]
        for name, count, make_row in extra_specs
    }


def apply_extreme_values(value, column=""):
    """Return a copy with very large positive and negative IDs and some extreme ranks and dates."""
    if isinstance(value, dict):
        return {name: apply_extreme_values(item, name) for name, item in value.items()}
    if isinstance(value, list):
        return [apply_extreme_values(item, column) for item in value]
    if value is None:
        return None
    if column == "seq" or column.startswith("id_"):
        return (value if value % 2 else -value) * (2**50 + 1)
    if column.startswith("orden") and value % 10 == 7:
        return 2**62 if value % 20 == 7 else -(2**62)
    if type(value) is date and value.toordinal() % 29 == 0:
        return (
            date(9999, 12, 30) if column.startswith("fecha_fin") else date(1400, 2, 28)
        )
    return value


class _RowFactory(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.rows = {}

    def mostly(self, value, *edge_cases, rate=0.03):
        return self.choice([None, *edge_cases]) if self.random() < rate else value

    def either(self, value, probability=0.5):
        return value if self.random() < probability else None

    def some(self, make_item, max_items):
        return self.mostly(
            [self.mostly(make_item()) for _ in range(self.randint(0, max_items))]
        )

    def pending(self, probability=0.5):
        return self.random() < probability

    def museum_id(self):
        return self.mostly(self.choice([1, 1, 1, 2, 2, 3, 4, 5]), 9)

    def day(self, start=date(2025, 12, 1), n_steps=60, step=1):
        return start + timedelta(self.randrange(n_steps) * step)

    def after(self, base_date, *day_offsets):
        return (base_date or self.day()) + timedelta(self.choice(day_offsets))

    def price(self):
        return Decimal(self.choice(["0.00", "5.00", "5.00", "7.25", "-1.50"]))

    def stored(self, table, among=None, **filters):
        """Pick a row matching `filters` to reference: usually a stored row, occasionally any."""
        rows = [row for row in self.rows[table] if filters.items() <= row.items()]
        stored_rows = [row for row in rows if not row.get("pendiente")][:among]
        return self.choice(stored_rows if self.random() < 0.97 else rows)

    def museum(self, row_number, name):
        def make_opening_hours():
            opening, closing = self.choice([(0, 24), (0, 24), (2, 3), (3, 2)])
            return {
                "dia": self.mostly(self.randint(1, 7), 0, 8, rate=0.1),
                "hora_apertura": self.mostly(opening * MICROS_PER_HOUR),
                "hora_cierre": self.mostly(closing * MICROS_PER_HOUR),
            }

        def make_ticket_price():
            start = datetime.fromordinal(self.day(date(2026, 3, 1), 12).toordinal())
            start -= timedelta(
                self.choice([0, 0, 0, 260]), microseconds=self.choice([0, 0, -1, 1])
            )
            return {
                "fecha_inicio": self.mostly(start),
                "precio": self.mostly(self.price()),
                "tipo_ticket": self.mostly(self.choice(domains.TICKET_TYPES), "socio"),
                "fecha_fin": self.either(
                    self.after(start.date(), -1, 0, 1, 3, 20), 0.7
                ),
            }

        return {
            "id_museo": row_number,
            "nombre": name,
            "mision": self.choice([None, "m", "m" * 351]),
            "fecha_fundacion": date(1700, 1, row_number),
            "ciudad": self.choice(["Alba", "alba"]),
            "pais": self.choice([None, "Norte", "Alba"]),
            "horario": (
                [make_opening_hours() for _ in range(16)] + [None]
                if row_number < 5
                else None
            ),
            "tarifas": (
                [make_ticket_price() for _ in range(20)] + [None]
                if row_number != 4
                else []
            ),
        }

    def ticket(self, row_number):
        return {
            "id_museo": self.museum_id() or 1,
            "id_ticket": row_number * 3,
            "precio": self.price() if self.random() < 0.95 else Decimal("900.10"),
            "tipo_ticket": self.choice(
                [*domains.TICKET_TYPES, "adulto", "Adulto " * 3]
            ),
            "fecha_hora_ticket": self.mostly(self.day(date(2025, 6, 10), 55))
            or date(2024, 2, 29),
        }

    def ticket_request(self, row_number):
        # Covers the DST gap in the test time zone: the hour from 02:00 on 8 March 2026.
        timestamp = datetime(2026, 3, self.randint(2, 14), 2) + timedelta(
            minutes=10 * self.randint(-1, 7), microseconds=self.choice([0, 0, 0, 1, -1])
        )
        return {
            "seq": row_number * 7,
            "id_museo": self.museum_id(),
            "tipo_ticket": self.mostly(self.choice(domains.TICKET_TYPES), "socio", ""),
            "fecha_hora_ticket": self.mostly(timestamp),
        }

    def event(self, row_number):
        is_pending = self.pending(0.85)
        start = self.mostly(self.day(date(2025, 6, 20), 110), rate=0.06)
        return {
            "seq": row_number,
            "id_museo": self.museum_id(),
            "id_evento": self.either(self.randint(1, 10), 0.5 if is_pending else 0.95),
            "fecha_inicio_evento": start,
            "fecha_fin_evento": self.mostly(
                self.after(start, -9, 0, 1, 1, 1, 2, 3, 8), rate=0.06
            ),
            "nombre_evento": self.mostly("Taller", "t" * 151),
            "institucion_educativa": self.either("Liceo"),
            "cantidad_asistentes": self.mostly(self.randint(0, 90), -4, rate=0.2),
            "lugar_exposicion": self.mostly("Patio", "p" * 101, rate=0.2),
            "costo_persona": self.mostly(self.price()),
            "pendiente": is_pending,
        }

    def work(self, row_number):
        def make_artist():
            birth_date = self.mostly(date(1700, 1, 1), rate=0.15)
            return {
                "id_artista": self.mostly(self.randint(1, 14)),
                "nombre_artista": self.mostly(
                    self.choice("ABC"), " ", "n" * 61, rate=0.2
                ),
                "apellido_artista": self.mostly(self.choice("XYZ"), rate=0.2),
                "fecha_nacimiento": birth_date,
                "apodo_artista": self.either("😀" * 60),
                "fecha_muerte": self.either(
                    self.after(birth_date, -1, 0, 1, 20_000, 30_000)
                ),
                "descripcion_estilo_tecnicas": self.mostly("d", "d" * 301),
            }

        return {
            "id_obra": row_number,
            "nombre_obra": self.mostly(
                f"Obra {self.randint(1, 30)}", *TITLES, rate=0.4
            ),
            "fecha_periodo": self.mostly(self.choice(PERIODS)),
            "tipo_obra": self.mostly(
                self.choice(domains.WORK_TYPES), "Pintura", rate=0.2
            ),
            "dimensiones": self.mostly("60 x 45 cm", "0 x 0", "variables", rate=0.2),
            "estilo_descripcion": self.mostly(self.choice("EF")),
            "descripcion_materiales_tecnicas": self.mostly("Óleo sobre tabla", ""),
            "artistas": self.some(make_artist, 3),
            "pendiente": self.pending(0.55),
        }

    def employee(self, row_number):
        def make_degree():
            return {
                "titulo": self.mostly('Máster "A"', "t" * 101, ""),
                "ano": self.mostly(
                    self.choice(DEGREE_DATES), *EDGE_CASE_DEGREE_DATES, rate=0.2
                ),
                "especialidad": self.mostly("😀" * 200, "e" * 201),
            }

        degrees = json.dumps([make_degree() for _ in range(self.randint(0, 3))])
        return {
            "id_empleado_prof": row_number,
            "primer_nombre": self.mostly("Ana", "a" * 21),
            "segundo_nombre": self.either("Luz"),
            "primer_apellido": self.mostly("Paz"),
            "segundo_apellido": self.mostly(""),
            "fecha_nacimiento": self.mostly(date(1970, 1, 1)),
            "doc_identidad": self.mostly(self.randint(1, 150)),
            "dato_contacto": None,
            "idiomas": self.some(
                lambda: self.mostly(self.choice([1, 2, 3, 4, 5, 24]), 0, 25), 2
            ),
            "formaciones": self.mostly(degrees, *EDGE_CASE_DEGREES, rate=0.3),
            "pendiente": self.pending(0.7),
        }

    def node(self, row_number):
        is_org_unit = row_number % 2 == 0
        node_id = (row_number + 1) // 2
        node_class, level_column = (
            ("organizacional", "nivel") if is_org_unit else ("fisica", "tipo")
        )
        levels = domains.UNIT_LEVELS if is_org_unit else domains.SPACE_TYPES
        existing_nodes = [
            row for row in self.rows["estructura"] if row["clase"] == node_class
        ]
        parent = (
            self.either(self.choice(existing_nodes[-2:]), 0.75)
            if existing_nodes
            else None
        )
        level = 0
        if parent and parent[level_column] in levels:
            level = min(levels.index(parent[level_column]) + 1, len(levels) - 1)
        museum_id = self.mostly(parent["id_museo"], 2) if parent else self.museum_id()
        row = {
            "id_estructura": node_id,
            "clase": node_class,
            "id_museo": museum_id,
            "nombre": self.mostly(f"N{node_id}", "n" * 60, "n" * 101),
            "nivel": None,
            "tipo": self.mostly("seccion", "piso"),
            "descripcion": None,
            "direccion": self.either("Calle 1", 0.8 if level == 0 else 0.04),
            "id_jerarquia_museo": self.mostly(
                parent["id_museo"] if parent else museum_id, 3
            ),
            "id_jerarquia_estructura": self.mostly(
                parent and parent["id_estructura"],
                node_id,
                node_id + 1,
                node_id + 2,
                rate=0.15,
            ),
            "pendiente": self.pending(0.15 if node_id < 50 else 0.9),
        }
        return {
            **row,
            level_column: self.mostly(levels[level], "otro", levels[0], rate=0.1),
        }

    def collection(self, row_number):
        org_unit = self.stored("estructura", clase="organizacional")
        return {
            "id_coleccion": row_number,
            "id_museo": self.mostly(org_unit["id_museo"]),
            "id_estructura_org": org_unit["id_estructura"],
            "nombre_coleccion": self.mostly(self.choice("CD"), "c" * 81),
            "descripcion_caracteristica": self.mostly("d"),
            "palabra_clave": "p",
            "orden_recorrido": self.mostly(self.choice([1, 1, self.randint(-2, 25)])),
            "pendiente": self.pending(0.7),
        }

    def room(self, row_number):
        space = self.stored("estructura", clase="fisica")
        collection = self.stored("coleccion_permanente")
        base_date = self.choice([date(2025, 7, 25), date(2026, 3, 9)])
        closure_start = self.either(self.day(base_date, 7))
        key = {
            "id_museo": space["id_museo"] or 1,
            "id_estructura_fisica": space["id_estructura"],
            "id_sala": row_number % 5,
        }
        if any(key.items() <= room.items() for room in self.rows["sala_exposicion"]):
            key["id_sala"] = row_number + 5
        return {
            **key,
            "nombre_sala": self.mostly(self.choice("RS"), rate=0.2),
            "descripcion": None,
            "fecha_ini_cierre": closure_start,
            "fecha_fin_cierre": self.either(
                self.after(closure_start, -1, 0, 1, 2), base_date.year % 2 or 0.7
            ),
            "id_museo_coleccion": self.mostly(collection["id_museo"]),
            "id_estructura_org": self.mostly(collection["id_estructura_org"], 999),
            "id_coleccion": self.mostly(collection["id_coleccion"], rate=0.1),
            "orden_recorrido": self.mostly(self.randint(1, 3), rate=0.2),
        }

    def stint(self, row_number):
        org_unit = self.stored("estructura", among=3, clase="organizacional")
        is_pending = self.pending()
        start = self.day(
            date(2022, 12, 31) if is_pending else date(2012, 2, 29), 12, step=365
        )
        return {
            "seq": row_number,
            "id_empleado": self.mostly(
                self.stored("empleado_profesional", 6)["id_empleado_prof"]
            ),
            "id_museo": self.mostly(org_unit["id_museo"], 2, 3, rate=0.1),
            "id_estructura_org": org_unit["id_estructura"],
            "fecha_inicio": self.mostly(start),
            "rol_empleado": self.mostly(
                self.choice(domains.MAINTENANCE_ROLES),
                "director",
                "x",
                "r" * 71,
                rate=0.25,
            ),
            "fecha_fin": self.either(
                self.after(start, -400, 0, 365, 366, 1826, 4500), 0.7
            ),
            "pendiente": is_pending,
        }

    def placement(self, row_number):
        def make_maintenance_plan():
            return {
                "id_mantenimiento_obra": self.mostly(self.randint(1, 2)),
                "actividad": "Limpieza",
                "frecuencia": self.mostly(30, 0, 36_500, 36_501, 2**40, rate=0.3),
                "tipo_resposable": self.mostly(
                    self.choice(domains.PLAN_ROLES), "x", rate=0.2
                ),
            }

        is_pending = self.pending(0.7)
        room = self.stored("sala_exposicion", among=self.choice([2, 10]))
        collection = self.stored("coleccion_permanente")
        employment = self.stored("historico_empleado")
        start = self.day(date(2022, 12, 31), 12, step=73)
        if is_pending:
            start = self.mostly(
                self.day(date(2025, 1, 1) + timedelta(row_number // 4), 20), start
            )
        end = self.either(
            self.after(start, -1, 0, 73, 73, 146, 900), 0.12 if is_pending else 0.7
        )
        placement_id = self.either(self.randint(1, 9), 0.3 if is_pending else 0.95)
        featured = self.either("si", 0.6 if is_pending else 0.2)
        rank = self.choice(
            [self.randint(-1, 5), self.randint(1, 5), self.randint(1, 90)]
        )
        return {
            "seq": row_number,
            "id_obra": self.mostly(
                self.stored("obra", self.choice([2, None, None]))["id_obra"]
            ),
            "id_historico_obra_movimiento": placement_id,
            "fecha_inicio": self.mostly(start),
            "tipo_obtencion": self.mostly(
                self.choice(domains.ACQUISITION_TYPES), "prestado"
            ),
            "destacada": self.mostly(featured or "no", "SI", "sip"),
            "id_museo_sala": self.mostly(room["id_museo"], 9),
            "id_estructura_fisica": room["id_estructura_fisica"],
            "id_sala": self.mostly(room["id_sala"], rate=0.01),
            "id_museo_coleccion": collection["id_museo"],
            "id_estructura_org_coleccion": self.mostly(
                collection["id_estructura_org"], 999
            ),
            "id_coleccion": collection["id_coleccion"],
            "id_museo_empleado": employment["id_museo"],
            "id_estructura_org_empleado": employment["id_estructura_org"],
            "id_empleado": employment["id_empleado"],
            "fecha_inicio_empleado": employment["fecha_inicio"],
            "fecha_fin": end,
            "valor_obra": self.mostly(self.price(), Decimal("9999999999999999.99")),
            "orden_recomendado": self.either(rank, 0.7),
            "planes": self.some(make_maintenance_plan, 4),
            "pendiente": is_pending,
        }

    def maintenance(self, row_number):
        placement = self.stored("historico_obra_movimiento", among=40)
        employment = self.stored("historico_empleado")
        start = self.mostly(
            self.after(employment["fecha_inicio"], -1, 0, 0, 365, 366, 5000)
        )
        return {
            "id_historico_mant_re": row_number,
            "id_obra": placement["id_obra"],
            "id_historico_obra_movimiento": placement["id_historico_obra_movimiento"],
            "id_mantenimiento_obra": self.mostly(self.randint(1, 2)),
            "fecha_inicio": start,
            "observaciones": self.mostly("", "o" * 251, rate=0.15),
            "id_empleado": employment["id_empleado"],
            "id_museo": employment["id_museo"],
            "id_estructura_org": employment["id_estructura_org"],
            "fecha_inicio_hist_empleado": self.mostly(
                employment["fecha_inicio"], self.day(), rate=0.1
            ),
            "fecha_fin": self.either(self.after(start, -1, 0, 0, 1, 2)),
            "pendiente": self.pending(0.6),
        }

    def language(self, row_number):
        return {
            "id_idioma": row_number,
            "nombre": self.mostly("lengua", "l" * 51, rate=0.15),
        }

    def note(self, row_number):
        return {
            "id_museo": self.randint(1, 7),
            "ano": self.mostly(date(1900 + row_number % 3, 1, 1)),
            "hechos_hist": self.mostly(self.choice("ab"), "h" * 351, rate=0.1),
        }

    def assignment(self, row_number):
        room = self.stored("sala_exposicion")
        space = self.stored("estructura", clase="fisica")
        location = self.choice(
            [room, {**space, "id_estructura_fisica": space["id_estructura"]}]
        )
        has_employee_details = self.random() < 0.95
        return {
            "seq": row_number,
            "id_museo": self.mostly(location["id_museo"], 9),
            "id_estructura_fisica": self.mostly(location["id_estructura_fisica"]),
            "id_empleado_mantenimiento_vigilancia": self.mostly(row_number % 9),
            "mes_ano": self.mostly(self.day(date(2024, 1, 1), 4, step=20)),
            "turno": self.mostly(self.choice(domains.SHIFTS), "vespertino"),
            "nombre_empleado_mv": (
                self.mostly("Ana", "n" * 21) if has_employee_details else None
            ),
            "apellido_empleado_mv": (
                "Sol" if has_employee_details and row_number % 9 else None
            ),
            "doc_identidad": row_number % 9 if has_employee_details else None,
            "tipo": (
                self.mostly("vigilancia", "mantenimiento", "x", rate=0.3)
                if has_employee_details
                else None
            ),
            "pendiente": self.pending(0.2),
        }

    def room_link(self, row_number):
        room = self.stored("sala_exposicion", among=6)
        is_pending = self.pending(0.8)
        collection = self.stored("coleccion_permanente", among=3)
        collection_ref = self.choice(
            [room, {**collection, "id_museo_coleccion": collection["id_museo"]}]
        )
        operation = self.mostly(self.choice(domains.LINK_OPERATIONS), "ALTA")
        return {
            "seq": row_number,
            "id_museo_sala": room["id_museo"],
            "id_estructura_fisica": room["id_estructura_fisica"],
            "id_sala": self.mostly(room["id_sala"], 999, rate=0.1),
            "id_museo_coleccion": collection_ref["id_museo_coleccion"],
            "id_estructura_org": collection_ref["id_estructura_org"],
            "id_coleccion": collection_ref["id_coleccion"],
            "orden_recorrido": self.either(self.randint(1, 9), 0.85),
            "operacion": operation if is_pending else None,
            "pendiente": is_pending,
        }
