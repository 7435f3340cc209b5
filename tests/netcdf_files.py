"""Helpers for building small NetCDF files with synthetic test data."""

import struct
from itertools import product

import numpy as np

TYPE_CODES = {"S1": 2, "i2": 3, "i4": 4, "f4": 5, "f8": 6}
AXES = {
    "time": [-1, 0, 2],
    "lat": [30.5, 30.25, 30.0],
    "lon": [78.0, 78.5, 79.0, 79.5, 80.0],
}
DEPTHS = np.arange(45.0).reshape(3, 3, 5)


def encode(variables: dict, version: int = 1, unlimited: str | None = None) -> bytes:
    """Encode {name: (dimensions, big-endian array, attributes)} as a classic NetCDF file."""

    def pad(data: bytes) -> bytes:
        return data + bytes(-len(data) % 4)

    def pack_count(value: int) -> bytes:
        return struct.pack(">Q" if version == 5 else ">I", value)

    def pack_list(tag: int, entries: dict[str, bytes]) -> bytes:
        packed = (
            pack_count(len(name)) + pad(name.encode()) + payload
            for name, payload in entries.items()
        )
        return (
            struct.pack(">I", tag if entries else 0)
            + pack_count(len(entries))
            + b"".join(packed)
        )

    def pack_type(array: np.ndarray) -> bytes:
        return struct.pack(">I", TYPE_CODES[array.dtype.str[1:]])

    def pack_attribute(value) -> bytes:
        array = np.frombuffer(value.encode(), "S1") if isinstance(value, str) else value
        return pack_type(array) + pack_count(array.size) + pad(array.tobytes())

    dim_lengths = {
        d: n for dims, array, _ in variables.values() for d, n in zip(dims, array.shape)
    }
    num_records = dim_lengths.get(unlimited, 0)
    chunks = [
        (name, array)
        for name, (dims, array, _) in variables.items()
        if dims[0] != unlimited
    ]
    for record, (name, (dims, array, _)) in product(
        range(num_records), variables.items()
    ):
        if dims[0] == unlimited:
            chunks.append((name, array[record : record + 1]))
    body, offsets = b"", {}
    for name, array in chunks:
        offsets.setdefault(name, len(body))
        body += pad(array.tobytes())

    def pack_header(header_size: int) -> bytes:
        variable_entries = {
            name: b"".join(
                map(pack_count, [len(dims), *map(list(dim_lengths).index, dims)])
            )
            + pack_list(
                12, {key: pack_attribute(value) for key, value in attributes.items()}
            )
            + pack_type(array)
            + pack_count(0)
            + struct.pack(
                ">I" if version == 1 else ">Q",
                header_size + offsets.get(name, len(body)),
            )
            for name, (dims, array, attributes) in variables.items()
        }
        dim_entries = {
            name: pack_count(0 if name == unlimited else n)
            for name, n in dim_lengths.items()
        }
        global_attributes = {"title": pack_attribute("test")}
        sections = (
            pack_list(10, dim_entries)
            + pack_list(12, global_attributes)
            + pack_list(11, variable_entries)
        )
        return b"CDF" + bytes([version]) + pack_count(num_records) + sections

    return pack_header(len(pack_header(0))) + body


def make_cube(
    order=("time", "lat", "lon"), dtype=">f4", name="RAINFALL", **attributes
) -> dict:
    values = DEPTHS.transpose([list(AXES).index(axis) for axis in order]).astype(dtype)
    units = {"time": {"units": "days since 2020-01-01 00:00"}}
    axes = {a: ((a,), np.array(AXES[a], ">f8"), units.get(a, {})) for a in AXES}
    return {**axes, name: (order, values, attributes)}


def expected_cells(transform=lambda depth: depth) -> list[tuple]:
    coordinates = product(*AXES.values())
    return [
        (1, *coord, transform(float(depth)))
        for coord, depth in zip(coordinates, DEPTHS.flat)
    ]


def make_cube_with_axis(name: str, values: list[float], **attributes) -> dict:
    """Return the default cube with one axis's coordinates or attributes overridden."""
    return make_cube() | {
        name: ((name,), np.array(values, ">f8"), make_cube()[name][2] | attributes)
    }
