"""Order-dependent request jobs against row-at-a-time simulations of the same rules."""

from __future__ import annotations

import os

import pytest

from agendix.plans import appointments
from tests import sequential

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_transitions_match_sequential(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.seq: (r.cita_id, r.accion, r.aceptada, r.motivo, r.estado_resultante)
           for r in appointments.apply_appointment_transitions(spark, root).collect()}
    assert got == sequential.transitions(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_edits_match_sequential(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.seq: (r.cita_id, r.aceptada, r.motivo) for r in appointments.edit_appointments(spark, root).collect()}
    assert got == sequential.edits(root)


def _ts(v):
    return None if v is None else v.replace(tzinfo=None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_notice_cancellations_match_sequential(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.seq: (r.cita_id, r.aceptada, r.motivo) for r in appointments.cancel_with_notice(spark, root).collect()}
    assert got == sequential.cancellations(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_invoicing_matches_sequential(spark, data_dir, folder):
    from agendix.plans import invoicing
    root = os.path.join(data_dir, folder)
    got = {r.seq: (r.cita_id, r.aceptada, r.motivo)
           for r in invoicing.invoice_finalised_appointments(spark, root).collect()}
    assert got == sequential.invoicing(root, staff_only=True)
    got = {r.seq: (r.cita_id, r.aceptada, r.motivo) for r in invoicing.number_invoices(spark, root).collect()}
    assert got == sequential.invoicing(root, staff_only=False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_additions_match_sequential(spark, data_dir, folder):
    from agendix.plans import invoicing
    root = os.path.join(data_dir, folder)
    got = {r.seq: (r.idFact, r.tipo_item, r.item_id, r.aceptada, r.motivo, r.cant_resultante, r.precio_linea)
           for r in invoicing.add_invoice_items(spark, root).collect()}
    assert got == sequential.item_additions(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_invoice_states_match_sequential(spark, data_dir, folder):
    from agendix.plans import invoicing
    root = os.path.join(data_dir, folder)
    got = {r.idFact: (r.estado, r.metodo_pago, r.actualizado_en)
           for r in invoicing.set_invoice_status(spark, root).collect()}
    exp = sequential.invoice_states(root)
    assert got == {k: (v[0], v[1], _ts(v[2].to_pydatetime() if hasattr(v[2], "to_pydatetime") else v[2]))
                   for k, v in exp.items()}
