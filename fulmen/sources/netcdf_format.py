"""Encode and decode a netCDF file as NumPy arrays, following the classic format specification (versions 1, 2 and 5).

Files in the HDF5-based netCDF-4 format are read with the `netCDF4` package, if it is installed.
"""

import gzip
import io
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Type codes and list tags defined by the format specification.
_DTYPES_BY_CODE = {
    1: "i1",
    2: "S1",
    3: "i2",
    4: "i4",
    5: "f4",
    6: "f8",
    7: "u1",
    8: "u2",
    9: "u4",
    10: "i8",
    11: "u8",
}
_DIMENSION_LIST = 10
_VARIABLE_LIST = 11
_ATTRIBUTE_LIST = 12
_GZIP_MAGIC, _HDF5_MAGIC = b"\x1f\x8b", b"\x89HDF"


class Variable(NamedTuple):
    dimensions: tuple[str, ...]
    values: np.ndarray
    attributes: dict


def encode(variables: dict[str, Variable], attributes: dict) -> bytes:
    """Encode variables as CDF-5, the classic variant that supports 64-bit integers. Dimensions must not be empty."""
    dim_sizes = {
        name: size
        for v in variables.values()
        for name, size in zip(v.dimensions, v.values.shape)
    }
    blocks = [_encode_padded_block(variable.values) for variable in variables.values()]

    def encode_header(offset: int) -> bytes:
        entries = []
        for (name, variable), block in zip(variables.items(), blocks):
            dim_ids = [
                list(dim_sizes).index(dimension) for dimension in variable.dimensions
            ]
            metadata = (
                _encode_name(name)
                + _counts(len(dim_ids), *dim_ids)
                + _encode_attributes(variable.attributes)
            )
            entries.append(
                metadata
                + _encode_type_code(variable.values)
                + _counts(len(block), offset)
            )
            offset += len(block)
        dimensions = _list(
            _DIMENSION_LIST,
            [_encode_name(name) + _counts(size) for name, size in dim_sizes.items()],
        )
        return (
            b"CDF\x05"
            + _counts(0)
            + dimensions
            + _encode_attributes(attributes)
            + _list(_VARIABLE_LIST, entries)
        )

    return b"".join([encode_header(len(encode_header(0))), *blocks])


def _counts(*numbers: int) -> bytes:
    return np.array(numbers, ">i8").tobytes()


def _encode_padded_block(values: np.ndarray) -> bytes:
    data = values.astype(values.dtype.newbyteorder(">")).tobytes()
    return data + bytes(-len(data) % 4)


def _to_char_array(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), "S1")


def _encode_name(text: str) -> bytes:
    return _counts(len(text.encode())) + _encode_padded_block(_to_char_array(text))


def _encode_type_code(values: np.ndarray) -> bytes:
    return next(
        code for code, name in _DTYPES_BY_CODE.items() if name == values.dtype.str[1:]
    ).to_bytes(4)


def _list(tag: int, entries: list[bytes]) -> bytes:
    return (
        (tag if entries else 0).to_bytes(4) + _counts(len(entries)) + b"".join(entries)
    )


def _encode_attributes(attributes: dict) -> bytes:
    entries = []
    for name, value in attributes.items():
        values = (
            _to_char_array(value) if isinstance(value, str) else np.atleast_1d(value)
        )
        entries.append(
            _encode_name(name)
            + _encode_type_code(values)
            + _counts(values.size)
            + _encode_padded_block(values)
        )
    return _list(_ATTRIBUTE_LIST, entries)


def decode(content: bytes) -> dict[str, Variable]:
    """Decode an optionally gzipped netCDF file into its variables, without masking or scaling the values."""
    if content.startswith(_GZIP_MAGIC):
        content = gzip.decompress(content)
    if content.startswith(_HDF5_MAGIC):
        return _decode_hdf5(content)
    if content[:4] not in (b"CDF\x01", b"CDF\x02", b"CDF\x05"):
        raise ValueError("Not a netCDF file")
    return _ClassicFileReader(content).variables()


def _decode_hdf5(content: bytes) -> dict[str, Variable]:
    try:
        import netCDF4
    except ImportError as error:
        raise RuntimeError(
            "Reading netCDF-4 files needs the netCDF4 package on the executors"
        ) from error
    with netCDF4.Dataset("in-memory", memory=content) as file:
        file.set_auto_maskandscale(False)
        return {
            name: Variable(
                v.dimensions,
                np.asarray(v[...]),
                {key: v.getncattr(key) for key in v.ncattrs()},
            )
            for name, v in file.variables.items()
        }


class _ClassicFileReader:
    def __init__(self, content: bytes):
        self._content = content
        self._header = io.BytesIO(content)
        version = self._header.read(4)[3]
        self._count_bytes = 8 if version == 5 else 4
        self._offset_bytes = 4 if version == 1 else 8

    def variables(self) -> dict[str, Variable]:
        n_records = self._count()
        dim_sizes = self._list(self._count)
        self._list(self._attribute)
        layouts = self._list(lambda: self._layout(list(dim_sizes)))

        # Variables along the unlimited dimension (size 0) are interleaved record by record.
        slab_sizes = {
            name: dtype.itemsize * math.prod(dim_sizes[dim] for dim in dims[1:])
            for name, (dims, _, dtype, _) in layouts.items()
            if dims and dim_sizes[dims[0]] == 0
        }
        record_bytes = sum(
            size + (-size % 4 if len(slab_sizes) > 1 else 0)
            for size in slab_sizes.values()
        )
        variables = {}
        for name, (dims, attributes, dtype, offset) in layouts.items():
            shape = [dim_sizes[dim] or n_records for dim in dims]
            strides = [
                dtype.itemsize * math.prod(shape[axis + 1 :])
                for axis in range(len(shape))
            ]
            if name in slab_sizes:
                strides[0] = record_bytes
            values = np.ndarray(
                shape,
                dtype,
                self._content,
                offset if all(shape) else 0,
                strides or None,
            )
            variables[name] = Variable(
                dims, values.astype(dtype.newbyteorder("=")), attributes
            )
        return variables

    def _count(self) -> int:
        return self._number(self._count_bytes)

    def _number(self, size: int) -> int:
        data = self._header.read(size)
        if len(data) < size:
            raise ValueError("The netCDF header is cut off")
        return int.from_bytes(data)

    def _padded(self, size: int) -> bytes:
        return self._header.read(size + -size % 4)[:size]

    def _dtype(self) -> np.dtype:
        return np.dtype(">" + _DTYPES_BY_CODE[self._number(4)])

    def _list(self, read_entry: Callable) -> dict:
        self._number(4)
        return {
            self._padded(self._count()).decode(): read_entry()
            for _ in range(self._count())
        }

    def _attribute(self) -> str | np.ndarray:
        dtype = self._dtype()
        data = self._padded(self._count() * dtype.itemsize)
        if dtype.kind == "S":
            return data.decode(errors="replace").rstrip("\0")
        return np.frombuffer(data, dtype).squeeze()[()]

    def _layout(self, dim_names: list[str]) -> tuple:
        dims = tuple(dim_names[self._count()] for _ in range(self._count()))
        attributes = self._list(self._attribute)
        dtype = self._dtype()
        self._count()
        return dims, attributes, dtype, self._number(self._offset_bytes)
