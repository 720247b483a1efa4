"""Brute-force reference implementations that process one row or request at a time."""

from collections import Counter, defaultdict
from itertools import count, pairwise

from tests.support.relational import to_relational_tables, get_room_links
from tests.support.row_rules import (
    parse_degree,
    get_degree_reject_code,
    differs,
    distinct,
    sql_equals,
    first,
    is_non_decreasing,
    parse_json_array,
    find_missing_fields,
    violates_domain,
    make_orphan_finder,
    pending,
    select_columns,
    stored,
    too_long,
)
from vitrina.defaults import INTAKE_DATE
from vitrina.schema.domains import UNIT_LEVELS
from vitrina.schema.relational import RELATIONAL_TABLES, WORKERS
from vitrina.schema.tables import (
    ASSIGNMENTS,
    COLLECTIONS,
    EMPLOYEES,
    EVENTS,
    PLACEMENTS,
    ROOM_LINKS,
    STRUCTURE,
    TABLES,
    WORKER_DETAILS,
    WORKER_ID,
)

EVENT_DATE_COLUMNS = ("fecha_inicio_evento", "fecha_fin_evento")
ROOM_KEY = ("id_museo_sala", "id_estructura_fisica", "id_sala")
RANK = "orden_recomendado"
PLACEMENT_ID = "id_historico_obra_movimiento"


def _get_event_dates(event):
    return tuple(event[name] for name in EVENT_DATE_COLUMNS)


def _events_overlap(left, right):
    return sql_equals(left["id_museo"], right["id_museo"]) and any(
        is_non_decreasing(_get_event_dates(outer)[0], day, _get_event_dates(outer)[1])
        for inner, outer in ((left, right), (right, left))
        for day in _get_event_dates(inner)
    )


def _process_bookings(tables, check_extra_rules):
    booked_events = stored(tables, "evento")
    for request in pending(tables, "evento"):
        if request["id_evento"] is None:
            start, end = _get_event_dates(request)
            code = first(
                end_before_start=differs(start, end) and end < start,
                overlap=any(_events_overlap(request, event) for event in booked_events),
                **check_extra_rules({**request, "lugar_exposicion": None}),
            )
            if code is None:
                booked_events.append(request)
            yield select_columns(request, "seq", "id_museo", reject_code=code)


def register_events(tables):
    find_fk_violations = make_orphan_finder(tables, EVENTS)
    ids = count(
        max((e["id_evento"] or 0 for e in stored(tables, "evento")), default=0) + 1
    )

    def check_constraints(request):
        return {
            "too_long": too_long(EVENTS, request),
            "too_short": sql_equals(*_get_event_dates(request)),
            "required": find_missing_fields(EVENTS, request),
            "orphan": find_fk_violations(request),
        }

    for result in _process_bookings(tables, check_constraints):
        yield {**result, "id_evento": None if result["reject_code"] else next(ids)}


def stream_event_bookings(tables):
    return _process_bookings(
        tables,
        lambda r: {
            "too_short": sql_equals(*_get_event_dates(r)),
            "required": None in (r["id_museo"], *_get_event_dates(r)),
        },
    )


def reschedule_events(tables):
    booked_events = stored(tables, "evento")
    changes = [row for row in pending(tables, "evento") if row["id_evento"] is not None]
    for change in changes:
        start, end = _get_event_dates(change)
        museum_events = [
            event
            for event in booked_events
            if sql_equals(event["id_museo"], change["id_museo"])
        ]
        matches = (
            event
            for event in museum_events
            if event["id_evento"] == change["id_evento"]
        )
        target = max(matches, key=lambda event: event["seq"], default=None)
        other_ranges = [
            _get_event_dates(event) for event in museum_events if event is not target
        ]
        change["reject_code"] = first(
            event_missing=target is None,
            too_short=is_non_decreasing(end, start),
            overlap=any(
                is_non_decreasing(a, start, b)
                or is_non_decreasing(a, end, b)
                or is_non_decreasing(start, a, end)
                for a, b in other_ranges
            ),
            required=None in (start, end),
        )
        if change["reject_code"] is None:
            target.update(select_columns(change, *EVENT_DATE_COLUMNS))
    columns = ("seq", "id_museo", "id_evento", "reject_code", *EVENT_DATE_COLUMNS)
    return [select_columns(row, *columns) for row in booked_events + changes]


def add_to_tour(tour, move):
    """Insert a move into the tour in place, clamping its rank, shifting rows and renumbering."""
    ranks, target_rank = [row[RANK] for row in tour if row[RANK] is not None], move[
        RANK
    ]
    if ranks and target_rank is not None and target_rank > max(ranks):
        target_rank = max(ranks) + 1
    if not ranks and target_rank is None:
        target_rank = 1

    artwork_rows = [row for row in tour if row["id_obra"] == move["id_obra"]]
    occupied_ranks, next_free_rank = {row[RANK] for row in artwork_rows} - {
        None
    }, target_rank
    while next_free_rank in occupied_ranks:
        next_free_rank += 1
    consecutive_rows = [
        row
        for row in artwork_rows
        if is_non_decreasing(target_rank, row[RANK], next_free_rank)
    ]
    if consecutive_rows:
        for row in consecutive_rows + [
            row for row in tour if is_non_decreasing(target_rank, row[RANK])
        ]:
            row[RANK] += 1

    move[RANK] = target_rank
    tour.append(move)
    rank_limit = max(row[RANK] for row in tour if row[RANK] is not None) + 1
    tour.sort(key=lambda row: (row[RANK] is None, row[RANK], row["seq"]))
    for position, row in enumerate(tour, 1):
        row[RANK] = min(position, rank_limit)


def _build_tours(placements):
    tours = defaultdict(list)
    for row in placements:
        if None not in (row["id_museo_coleccion"], row["id_obra"]):
            tours[row["id_museo_coleccion"]].append(row)
    return tours


def replay_tour_ranks(tables):
    tours = _build_tours(stored(tables, PLACEMENTS.name))
    for museum, moves in _build_tours(pending(tables, PLACEMENTS.name)).items():
        for move in moves:
            add_to_tour(tours[museum], move)
    rows = (row for tour in tours.values() for row in tour)
    return [
        select_columns(row, "seq", "id_museo_coleccion", "id_obra", RANK)
        for row in rows
    ]


def _process_artwork_moves(tables):
    history = stored(tables, PLACEMENTS.name)
    tours = _build_tours(history)
    find_fk_violations = make_orphan_finder(tables, PLACEMENTS)
    ids = count(max((row[PLACEMENT_ID] or 0 for row in history), default=0) + 1)
    for move in pending(tables, PLACEMENTS.name):
        artwork_rows = [
            row for row in history if sql_equals(row["id_obra"], move["id_obra"])
        ]
        featured_in_room = (
            row
            for row in history
            if row["destacada"] == "si" and row["fecha_fin"] is None
            if all(sql_equals(row[name], move[name]) for name in ROOM_KEY)
        )
        code = first(
            too_long=too_long(PLACEMENTS, move),
            featured_taken=move["destacada"] == "si"
            and any(row not in artwork_rows for row in featured_in_room),
            rank_on_closed=None not in (move["fecha_fin"], move[RANK]),
            end_not_after_start=is_non_decreasing(
                move["fecha_fin"], move["fecha_inicio"]
            ),
            start_not_latest=any(
                is_non_decreasing(move["fecha_inicio"], r["fecha_inicio"])
                for r in artwork_rows
            ),
            required=find_missing_fields(PLACEMENTS, move),
            domain=violates_domain(PLACEMENTS, move),
            orphan=find_fk_violations(move),
        )
        if code:
            yield {
                **move,
                "reject_code": code,
                "fecha_fin": None,
                RANK: None,
                PLACEMENT_ID: None,
            }
            continue
        dated_rows = (row for row in artwork_rows if row["fecha_inicio"])
        latest = max(
            dated_rows, key=lambda row: (row["fecha_inicio"], row["seq"]), default=None
        )
        for row in artwork_rows:
            if row is latest or row["fecha_fin"] is None:
                row["fecha_fin"] = move["fecha_inicio"]
        move[PLACEMENT_ID] = next(ids)
        history.append(move)
        add_to_tour(tours[move["id_museo_coleccion"]], move)
    yield from history


def register_placements(tables):
    return [
        select_columns(row, "seq", "id_obra", "reject_code", "fecha_fin")
        for row in _process_artwork_moves(tables)
    ]


def stream_placements(tables):
    base_columns = (
        "seq",
        "id_obra",
        "reject_code",
        *ROOM_KEY,
        "id_museo_coleccion",
        "destacada",
    )
    history_columns = ("fecha_inicio", PLACEMENT_ID, "fecha_fin", RANK)
    return [
        select_columns(row, *base_columns, *history_columns)
        for row in _process_artwork_moves(tables)
    ]


def _process_structure_requests(tables, clase, kind, check_hierarchy):
    museums = {museum["id_museo"] for museum in tables["museo"]}
    nodes = (row for row in stored(tables, "estructura") if row["clase"] == clase)
    kind_by_node = {
        (row["id_museo"], row["id_estructura"]): row[kind]
        for row in nodes
        if row["id_museo"]
    }
    for node in pending(tables, "estructura"):
        if node["clase"] != clase:
            continue
        museum, parent_id = node["id_museo"], node["id_jerarquia_estructura"]
        code = first(
            too_long=too_long(STRUCTURE, node),
            self_parent=museum is not None and parent_id == node["id_estructura"],
            **check_hierarchy(node, parent_id, kind_by_node.get((museum, parent_id))),
            required=find_missing_fields(STRUCTURE, node),
            domain=violates_domain(STRUCTURE, node),
            orphan=museum not in museums,
        )
        if code is None:
            kind_by_node[museum, node["id_estructura"]] = node[kind]
        yield select_columns(node, "id_estructura", "id_museo", reject_code=code)


def register_org_units(tables):
    def check_hierarchy(unit, parent_id, parent_level):
        return {
            "parent_required": parent_id is None and differs(unit["nivel"], "Nivel 1"),
            "parent_missing": parent_id is not None and parent_level is None,
            "bad_level": parent_level not in (None, *UNIT_LEVELS)
            or None not in (parent_level, unit["nivel"])
            and (parent_level, unit["nivel"]) not in pairwise(UNIT_LEVELS),
        }

    return _process_structure_requests(
        tables, "organizacional", "nivel", check_hierarchy
    )


def register_spaces(tables):
    def check_hierarchy(space, parent_id, parent_type):
        is_interior = differs(space["tipo"], "edificio")
        return {
            "parent_required": is_interior and parent_id is None,
            "address_not_allowed": is_interior and space["direccion"] is not None,
            "parent_missing": parent_id is not None and parent_type is None,
            "floor_expected": parent_type == "edificio"
            and differs(space["tipo"], "piso"),
            "area_expected": parent_type == "piso"
            and differs(space["tipo"], "area seccion"),
            "parent_is_leaf": parent_type == "area seccion",
        }

    return _process_structure_requests(tables, "fisica", "tipo", check_hierarchy)


def insert_collections(tables):
    tour = stored(tables, COLLECTIONS.name)
    rejected = []
    find_fk_violations = make_orphan_finder(tables, COLLECTIONS)
    for request in pending(tables, COLLECTIONS.name):
        code = first(
            too_long=too_long(COLLECTIONS, request),
            required=find_missing_fields(COLLECTIONS, request),
            orphan=find_fk_violations(request),
        )
        if code:
            rejected.append({**request, "reject_code": code, "orden_recorrido": None})
            continue
        for row in tour:
            is_at_or_after = is_non_decreasing(
                request["orden_recorrido"], row["orden_recorrido"]
            )
            if is_at_or_after and row["id_museo"] == request["id_museo"]:
                row["orden_recorrido"] += 1
        tour.append(request)
    columns = ("id_coleccion", "id_museo", "reject_code", "orden_recorrido")
    return [select_columns(row, *columns) for row in tour + rejected]


def register_employees(tables):
    documents = {row["doc_identidad"] for row in stored(tables, EMPLOYEES.name)} - {
        None
    }
    known_languages = {row["id_idioma"] for row in tables["idioma"]}
    for request in pending(tables, EMPLOYEES.name):
        languages = request["idiomas"] or []
        degrees = (
            []
            if request["formaciones"] is None
            else parse_json_array(request["formaciones"])
        )
        reject_codes = [
            first(
                duplicate_document=request["doc_identidad"] in documents,
                too_long=too_long(EMPLOYEES, request),
                required=find_missing_fields(EMPLOYEES, request),
            ),
            *(
                first(
                    required=language is None,
                    duplicate_key=language in languages[:position],
                    orphan=language not in known_languages,
                )
                for position, language in enumerate(languages)
            ),
            first(bad_type=degrees is None),
            *(
                get_degree_reject_code(element, INTAKE_DATE)
                for element in degrees or ()
            ),
        ]
        code = next(filter(None, reject_codes), None)
        if code is None:
            documents.add(request["doc_identidad"])
        yield select_columns(
            request,
            "id_empleado_prof",
            reject_code=code,
            n_idiomas=0 if code else len(languages),
            n_formaciones=0 if code else len(degrees),
        )


def conform_degrees(tables):
    for employee in tables[EMPLOYEES.name]:
        elements = (
            []
            if employee["formaciones"] is None
            else parse_json_array(employee["formaciones"])
        )
        for entry_no, element in (
            [(0, None)] if elements is None else enumerate(elements, 1)
        ):
            title, award_date, speciality, _ = parse_degree(element)
            yield {
                "id_empleado_prof": employee["id_empleado_prof"],
                "entry_no": entry_no,
                "nombre_titulo": title,
                "ano": award_date,
                "descripcion_especialidad": speciality,
                "reject_code": (
                    get_degree_reject_code(element) if entry_no else "bad_type"
                ),
            }


def check_required(tables):
    for name, table in TABLES.items():
        for row in pending(tables, name) if table.has_requests else ():
            if missing_columns := find_missing_fields(table, row):
                violation = {"table_name": name, "row_id": row[table.row_id]}
                yield {
                    **violation,
                    "clase": row.get("clase"),
                    "missing": ",".join(missing_columns),
                }


def check_foreign_keys(tables):
    for name, table in TABLES.items():
        find_fk_violations = make_orphan_finder(tables, table)
        for row in distinct(tables[name]):
            for target in find_fk_violations(row):
                yield {
                    "table_name": name,
                    "row_id": row[table.row_id],
                    "target_table": target,
                }


def audit_dataset(tables, table_definitions=TABLES):
    for name, table in table_definitions.items():
        rows = tables[name]
        find_fk_violations = make_orphan_finder(tables, table)
        keys = [
            key for row in rows if None not in (key := tuple(row[k] for k in table.key))
        ]
        counts = {
            "too_long": sum(too_long(table, row) for row in rows),
            "required": sum(bool(find_missing_fields(table, row)) for row in rows),
            "domain": sum(violates_domain(table, row) for row in rows),
            "duplicate_key": len(keys) - len(set(keys)),
            "orphan": sum(bool(find_fk_violations(row)) for row in rows),
        }
        for rule, violations in counts.items():
            yield {
                "table_name": name,
                "rule": rule,
                "n_rows": len(rows),
                "violations": violations,
            }


def build_database(tables):
    db = {name: stored(tables, name) for name in TABLES if name != "solicitud_ticket"}
    nodes = db.pop("estructura")
    rooms = db["sala_exposicion"]
    museums = db["museo"]

    def explode(name, column):
        return [
            (row, element)
            for row in db[name]
            for element in row[column] or ()
            if element is not None
        ]

    links = {
        (artwork["id_obra"], artist["id_artista"])
        for artwork, artist in explode("obra", "artistas")
    }
    links = {link for link in links if None not in link}
    degree_lists = (
        parse_json_array(row["formaciones"] or "") or () for row in db[EMPLOYEES.name]
    )
    cities = {(museum["ciudad"], museum["pais"]) for museum in museums}
    db |= {
        "estructura_organizacional": [
            row for row in nodes if row["clase"] == "organizacional"
        ],
        "estructura_fisica": [row for row in nodes if row["clase"] == "fisica"],
        "horario": explode("museo", "horario"),
        "tipo_ticket_historico": explode("museo", "tarifas"),
        "mantenimiento_obra": explode(PLACEMENTS.name, "planes"),
        "hist_cierre": [room for room in rooms if room["fecha_ini_cierre"]],
        "col_sal": [room for room in rooms if room["id_coleccion"] is not None],
        "artista": {artist_id for _, artist_id in links},
        "art_obra": links,
        "emp_idi": {
            (r["id_empleado_prof"], x) for r, x in explode(EMPLOYEES.name, "idiomas")
        },
        "formacion_profesional": [
            x for degrees in degree_lists for x in degrees if isinstance(x, dict)
        ],
        "lugar": cities | {country for _, country in cities if country is not None},
    }
    return [{"table_name": name, "n_rows": len(rows)} for name, rows in db.items()]


def museum_exchange_rank(tables):
    museums = {row["id_museo"] for row in tables["museo"]}
    columns = ("id_obra", "fecha_inicio", "seq", "id_museo_sala")
    placements = [
        tuple(row[name] for name in columns) for row in stored(tables, PLACEMENTS.name)
    ]
    destinations = defaultdict(list)
    for (work_id, *_, src), (next_work_id, *_, dst) in pairwise(
        sorted(p for p in placements if None not in p)
    ):
        if work_id == next_work_id and src != dst and {src, dst} <= museums:
            destinations[src].append(dst)

    scores = {museum: 1 / len(museums) for museum in museums}
    for _ in range(20):
        contributions = Counter()
        for museum, score in scores.items():
            for dst in (targets := destinations[museum] or museums):
                contributions[dst] += score / len(targets)
        scores = {
            museum: 0.15 / len(museums) + 0.85 * contributions[museum]
            for museum in museums
        }
    return [{"id_museo": museum, "score": score} for museum, score in scores.items()]


def dump_database(tables):
    for name, rows in to_relational_tables(tables).items():
        yield {"table_name": name, "n_rows": len(rows)}


def audit_database(tables):
    return audit_dataset(to_relational_tables(tables), RELATIONAL_TABLES)


def import_database(tables):
    """Reject invalid rows across all tables until none remain, then yield counts by outcome."""
    remaining = to_relational_tables(tables)
    outcomes = Counter()
    changed = True
    while changed:
        changed = False
        for name, table in RELATIONAL_TABLES.items():
            find_fk_violations = make_orphan_finder(remaining, table)
            reject_codes = [
                first(
                    too_long=too_long(table, row),
                    required=find_missing_fields(table, row),
                    domain=violates_domain(table, row),
                    orphan=find_fk_violations(row),
                )
                for row in remaining[name]
            ]
            remaining[name] = [
                row for row, code in zip(remaining[name], reject_codes) if not code
            ]
            outcomes.update((name, code) for code in reject_codes if code)
            changed |= any(reject_codes)
    for name, table in RELATIONAL_TABLES.items():
        outcomes[name, "loaded"] = len(
            {tuple(map(row.get, table.key)) for row in remaining[name]}
        )
        outcomes[name, "duplicate_key"] = (
            len(remaining[name]) - outcomes[name, "loaded"]
        )
    for (name, outcome), n_rows in (+outcomes).items():
        yield {"table_name": name, "outcome": outcome, "n_rows": n_rows}


def merge_room_collections(tables):
    def get_link_key(row):
        return tuple(map(row.get, ROOM_LINKS.key))

    links = {
        get_link_key(row): row["orden_recorrido"] for row in get_room_links(tables)
    }
    outcomes = defaultdict(list, {key: [] for key in links})
    find_fk_violations = make_orphan_finder(tables, ROOM_LINKS)
    for request in pending(tables, ROOM_LINKS.name):
        key, position = get_link_key(request), request["orden_recorrido"]
        is_valid = {
            "alta": key not in links
            and position is not None
            and not find_fk_violations(request),
            "cambio": key in links and position is not None,
            "baja": key in links,
        }.get(request["operacion"], False)
        outcomes[key].append(is_valid)
        if is_valid and request["operacion"] == "baja":
            del links[key]
        elif is_valid:
            links[key] = position
    for key in (key for key in outcomes if None not in key):
        yield dict(
            zip(ROOM_LINKS.key, key),
            linked=key in links,
            orden_recorrido=links.get(key),
            n_applied=outcomes[key].count(True),
            n_refused=outcomes[key].count(False),
        )


def register_assignments(tables):
    assignments = sorted(stored(tables, ASSIGNMENTS.name), key=lambda row: row["seq"])
    shifts = {tuple(map(row.get, ASSIGNMENTS.key)): row["turno"] for row in assignments}
    known_workers = {
        row[WORKER_ID]
        for row in assignments
        if {*map(row.get, WORKER_DETAILS)} != {None}
    }
    find_fk_violations = make_orphan_finder(tables, ASSIGNMENTS)
    for request in pending(tables, ASSIGNMENTS.name):
        code = first(
            too_long=too_long(ASSIGNMENTS, request),
            required=find_missing_fields(ASSIGNMENTS, request),
            domain=violates_domain(ASSIGNMENTS, request),
            orphan=find_fk_violations(request),
            unknown_worker=request[WORKER_ID] not in known_workers
            and any(
                rule(WORKERS, request)
                for rule in (too_long, find_missing_fields, violates_domain)
            ),
        )
        key = tuple(map(request.get, ASSIGNMENTS.key))
        action = None
        previous_shift = None
        if code is None:
            action = "updated" if key in shifts else "inserted"
            previous_shift = shifts.get(key)
            shifts[key] = request["turno"]
            known_workers.add(request[WORKER_ID])
        yield select_columns(
            request,
            "seq",
            reject_code=code,
            action=action,
            previous_turno=previous_shift,
        )
