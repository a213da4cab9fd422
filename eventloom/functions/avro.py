"""Vectorized Arrow UDFs for Avro binary encoding and decoding of flat records.

``from_avro`` requires a connector that Spark does not bundle, supports only one writer schema and
accepts trailing bytes after a record. Logs contain multiple writer schemas and corrupt messages.
"""

import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle the UDFs' helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Avro type -> (Spark type, Arrow type).
_TYPE_MAPPING = {
    "boolean": ("boolean", pa.bool_()),
    "int": ("int", pa.int32()),
    "long": ("bigint", pa.int64()),
    "float": ("float", pa.float32()),
    "double": ("double", pa.float64()),
    "bytes": ("binary", pa.binary()),
    "fixed": ("binary", pa.binary()),
    "string": ("string", pa.string()),
    "enum": ("string", pa.string()),
}
_FLOAT_DTYPES = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}


class AvroName(NamedTuple):
    """The fully qualified name and aliases of a record, enum or fixed type."""

    full: str = ""
    aliases: tuple[str, ...] = ()

    def reads(self, writer_name: "AvroName") -> bool:
        """Return whether this reader name resolves ``writer_name``. Namespaces are compared only for aliases."""
        return (
            self.full.rpartition(".")[2] == writer_name.full.rpartition(".")[2]
            or writer_name.full in self.aliases
        )


class AvroType(NamedTuple):
    """A field's type, or one branch of its union."""

    name: str
    logical: str | None = None
    symbols: tuple[str, ...] = ()
    size: int = 0
    named: AvroName = AvroName()
    default_symbol: str | None = None


class AvroField(NamedTuple):
    """A field of a flat record."""

    name: str
    branches: tuple[AvroType, ...]
    is_union: bool
    has_default: bool
    default: object = None
    aliases: tuple[str, ...] = ()

    @property
    def value_types(self) -> tuple[AvroType, ...]:
        """The non-null branches."""
        return tuple(branch for branch in self.branches if branch.name != "null")

    @property
    def required(self) -> bool:
        """Whether the field is non-nullable."""
        return self.value_types == self.branches

    @property
    def is_flat(self) -> bool:
        """Whether the field holds only scalars, with no record, array or map branch."""
        return all(avro_type.name in _TYPE_MAPPING for avro_type in self.value_types)


RecordLayout = Sequence[tuple[AvroField, str | None]]
"""A writer schema's fields in order, each paired with its output name, or None to skip it."""


def to_spark_type(avro_type: str) -> str:
    """Return the Spark type that an Avro type decodes to."""
    return _TYPE_MAPPING[avro_type][0]


def encode_record(fields: Sequence[AvroField], values: Sequence[Column]) -> Column:
    """Encode a record as Avro binary. ``values`` must match ``fields`` in order, type and nullability."""

    @F.arrow_udf("binary")
    def encode_avro(*columns: pa.Array) -> pa.Array:
        parts = [
            part
            for field, column in zip(fields, columns)
            for part in _encode_field(field, column)
        ]
        return pc.binary_join_element_wise(*parts, b"", null_handling="replace")

    return encode_avro(*values)


def decode_record(
    schema_id: Column, body: Column, layouts: Mapping[int, RecordLayout]
) -> Column:
    """Decode ``body`` into a struct with the fields from ``get_decoded_fields``.

    The result is null unless ``body`` is exactly one valid record of its writer schema.
    """
    field_types = {
        name: avro_type
        for fields in get_decoded_fields(layouts).values()
        for name, avro_type in fields.items()
    }
    field_types["writer"] = "long"
    record_type = pa.struct(
        [(name, _TYPE_MAPPING[avro_type][1]) for name, avro_type in field_types.items()]
    )

    @F.arrow_udf(
        ", ".join(
            f"`{name}` {_TYPE_MAPPING[avro_type][0]}"
            for name, avro_type in field_types.items()
        )
    )
    def decode_avro(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        writer_ids = schema_ids.fill_null(-1).to_numpy()
        records = [pa.nulls(1, record_type)]
        record_indices = np.zeros(len(writer_ids), np.int64)
        for writer_id in layouts.keys() & set(np.unique(writer_ids).tolist()):
            row_indices = np.flatnonzero(writer_ids == writer_id)
            values, is_valid = _VectorizedReader(bodies.take(row_indices)).record(
                layouts[writer_id]
            )
            values["writer"] = schema_ids.take(row_indices)
            arrays = [
                values.get(field.name, pa.nulls(len(row_indices), field.type))
                for field in record_type
            ]
            record_indices[row_indices] = sum(map(len, records)) + np.arange(
                len(row_indices)
            )
            records.append(
                pa.StructArray.from_arrays(
                    arrays, type=record_type, mask=pa.array(~is_valid)
                )
            )
        return pa.concat_arrays(records).take(record_indices)

    return decode_avro(schema_id, body)


def get_decoded_fields(
    layouts: Mapping[int, RecordLayout],
) -> dict[str, dict[str, str]]:
    """Map each output name to its struct fields and their Avro types, with one field per writer type."""
    decoded_fields: dict[str, dict[str, str]] = {}
    for schema_id, layout in layouts.items():
        for field, name in layout:
            for avro_type in field.value_types:
                if avro_type.name not in _TYPE_MAPPING:
                    raise ValueError(
                        f"schema {schema_id} is not flat: {field.name} is of type {avro_type.name}"
                    )
                if name:
                    decoded_fields.setdefault(name, {})[
                        _decoded_field_name(name, avro_type)
                    ] = avro_type.name
    return decoded_fields


def _decoded_field_name(name: str, avro_type: AvroType) -> str:
    return f"{name}_as_{avro_type.name}"


def _encode_field(field: AvroField, column: pa.Array) -> list[pa.Array]:
    (avro_type,) = field.value_types
    not_null = column.is_valid().to_numpy(zero_copy_only=False)
    parts = []
    if field.is_union:
        branch_index = field.branches.index(avro_type)
        parts.append(
            _encode_varints(
                pa.array(np.where(not_null, branch_index, 1 - branch_index))
            )
        )
    if avro_type.name == "string":
        return [
            *parts,
            _encode_varints(pc.binary_length(column)),
            column.cast(pa.binary()),
        ]
    if avro_type.name in ("int", "long"):
        return [*parts, _encode_varints(column)]
    dtype = _FLOAT_DTYPES.get(avro_type.name, np.dtype("u1"))
    numbers = column.cast(pa.from_numpy_dtype(dtype)).fill_null(0).to_numpy()
    return [
        *parts,
        _take_leading_bytes(
            numbers.view(np.uint8).reshape(-1, dtype.itemsize),
            not_null * dtype.itemsize,
        ),
    ]


def _encode_varints(column: pa.Array) -> pa.Array:
    """Encode integers as zigzag varints. Nulls produce no bytes."""
    numbers = column.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(
        0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64
    )
    has_continuation = shifted > 0x7F
    varint_bytes = (shifted & 0x7F).astype(np.uint8) | (
        has_continuation.astype(np.uint8) << 7
    )
    sizes = (has_continuation.sum(axis=1) + 1) * column.is_valid().to_numpy(
        zero_copy_only=False
    )
    return _take_leading_bytes(varint_bytes, sizes)


def _take_leading_bytes(matrix: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return _build_binary_array(
        offsets, matrix[np.arange(matrix.shape[1]) < sizes[:, None]]
    )


def _build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class _VectorizedReader:
    """Decodes a batch of bodies that share a writer schema, field by field, with one offset per body.

    Methods read only the rows selected by ``row_mask``. Corrupt rows are set to False in ``sound``.
    """

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[bodies.offset :][: len(bodies) + 1]
        self.data = np.concatenate(
            [np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)]
        )
        self.at, self.end = bounds[:-1], bounds[1:]
        self.sound = np.ones(len(bodies), bool)

    def record(self, layout: RecordLayout) -> tuple[dict[str, pa.Array], np.ndarray]:
        values = {}
        for field, name in layout:
            valid_mask = self.sound.copy()
            branch_indices = (
                self._choice(valid_mask, len(field.branches)) if field.is_union else 0
            )
            for index, avro_type in enumerate(field.branches):
                if avro_type.name != "null":
                    column = self._value(
                        avro_type, self.sound & (branch_indices == index)
                    )
                    if name:
                        values[_decoded_field_name(name, avro_type)] = column
        return values, self.sound & (self.at == self.end)

    def _value(self, avro_type: AvroType, row_mask: np.ndarray) -> pa.Array:
        if avro_type.name == "string":
            return self._text(self._bytes(row_mask, self._number(row_mask, 64)))
        if avro_type.name in ("bytes", "fixed"):
            return self._bytes(
                row_mask,
                (
                    avro_type.size
                    if avro_type.name == "fixed"
                    else self._number(row_mask, 64)
                ),
            )
        if avro_type.name == "enum":
            indices = self._choice(row_mask, len(avro_type.symbols))
            return pa.array(avro_type.symbols, pa.string()).take(
                pa.array(indices, mask=~(row_mask & self.sound))
            )
        if avro_type.name == "boolean":
            byte = self.data[self._advance(row_mask, 1)]
            self.sound &= ~row_mask | (byte <= 1)
            values = byte == 1
        elif avro_type.name in _FLOAT_DTYPES:
            size = _FLOAT_DTYPES[avro_type.name].itemsize
            values = self.data[
                self._advance(row_mask, size)[:, None] + np.arange(size)
            ].view(_FLOAT_DTYPES[avro_type.name])
        else:
            values = (
                self._number(row_mask, 64)
                if avro_type.name == "long"
                else self._number(row_mask, 32).astype(np.int32)
            )
        return pa.array(values.ravel(), mask=~row_mask)

    def _advance(self, row_mask: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Advance by ``size`` bytes and return the previous offsets."""
        start = self.at
        self.sound &= ~row_mask | ((size >= 0) & (size <= self.end - start))
        self.at = start + np.where(row_mask & self.sound, size, 0)
        return start

    def _number(self, row_mask: np.ndarray, bits: int) -> np.ndarray:
        zigzag = np.zeros(len(row_mask), np.uint64)
        for shift in range(0, bits, 7):
            byte = np.where(row_mask, self.data[self._advance(row_mask, 1)], 0).astype(
                np.uint64
            )
            if bits - shift < 7:
                self.sound &= byte >> (bits - shift) == 0
            zigzag |= (byte & 0x7F) << shift
            row_mask = self.sound & (byte > 0x7F)
            if not row_mask.any():
                break
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def _choice(self, row_mask: np.ndarray, num_options: int) -> np.ndarray:
        indices = self._number(row_mask, 64)
        self.sound &= (indices >= 0) & (indices < num_options)
        return indices

    def _bytes(self, row_mask: np.ndarray, size: np.ndarray | int) -> pa.Array:
        start = self._advance(row_mask, size)
        values_and_gaps = _build_binary_array(
            np.column_stack([start, self.at]).ravel(), self.data
        )
        return values_and_gaps.take(
            pa.array(np.arange(len(row_mask)) * 2, mask=~row_mask)
        )

    def _text(self, values: pa.Array, row_offset: int = 0) -> pa.Array:
        """Decode bytes as UTF-8. Arrow validates whole arrays, so invalid values are located by bisection."""
        try:
            return values.cast(pa.string())
        except pa.ArrowInvalid:
            if len(values) == 1:
                self.sound[row_offset] = False
                return pa.nulls(1, pa.string())
            mid = len(values) // 2
            return pa.concat_arrays(
                [
                    self._text(values[:mid], row_offset),
                    self._text(values[mid:], row_offset + mid),
                ]
            )
