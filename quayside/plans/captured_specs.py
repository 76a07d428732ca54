"""Specs of the captured tables beyond ``specs``: the source's settings and the
eighteen tables that arrive inside change envelopes.

Enveloped tables have no landing hour columns or version column of their own: the
envelope's log position orders their versions. Their landing name joins the
source's schema and table.
"""

from __future__ import annotations

from quayside.operators.quality import Check
from quayside.plans.specs import SPECS, IngestSpec, columns_of

VERSIONED = """
        lasteditedby last_edited_by keep
        validfrom valid_from micros
        validto valid_to micros
"""
EDITED = """
        lasteditedby last_edited_by keep
        lasteditedwhen last_edited_when micros
"""

SYSTEM_PARAMETERS = IngestSpec(
    landing="application_system_parameters", raw="system_parameters", key="system_parameter_id",
    order="last_edited_when",
    columns=columns_of("""
        systemparameterid system_parameter_id keep
        deliveryaddressline1 delivery_address_line1 keep
        deliveryaddressline2 delivery_address_line2 keep
        deliverycityid delivery_city_id keep
        deliverypostalcode delivery_postal_code keep
        deliverylocation delivery_location keep
        postaladdressline1 postal_address_line1 keep
        postaladdressline2 postal_address_line2 keep
        postalcityid postal_city_id keep
        postalpostalcode postal_postal_code keep
        applicationsettings application_settings keep
    """ + EDITED),
    checks=(Check("unique", "system_parameter_id"),))


def _enveloped(schema: str, table: str, columns: str, layout: tuple = (),
               *checks: Check) -> IngestSpec:
    """A spec whose key is the first column and is checked to be unique."""
    mapped = columns_of(columns)
    return IngestSpec(landing=f"{schema}_{table}", raw=table, key=mapped[0][1], order="position",
                      columns=mapped, layout=layout, checks=(Check("unique", mapped[0][1]), *checks))


ENVELOPED = (
    _enveloped("application", "countries", """
        countryid country_id keep
        countryname country_name keep
        formalname formal_name keep
        isoalpha3code iso_alpha3_code keep
        isonumericcode iso_numeric_code keep
        countrytype country_type keep
        latestrecordedpopulation latest_recorded_population keep
        continent continent keep
        region region keep
        subregion subregion keep
        border border keep
    """ + VERSIONED, ("identity", "continent"), Check("unique", "country_name")),
    _enveloped("application", "state_provinces", """
        stateprovinceid state_province_id keep
        stateprovincename state_province_name keep
        stateprovincecode state_province_code keep
        countryid country_id keep
        salesterritory sales_territory keep
        border border keep
        latestrecordedpopulation latest_recorded_population keep
    """ + VERSIONED),
    _enveloped("application", "delivery_methods", """
        deliverymethodid delivery_method_id keep
        deliverymethodname delivery_method_name keep
    """ + VERSIONED),
    _enveloped("application", "payment_methods", """
        paymentmethodid payment_method_id keep
        paymentmethodname payment_method_name keep
    """ + VERSIONED),
    _enveloped("application", "transaction_types", """
        transactiontypeid transaction_type_id keep
        transactiontypename transaction_type_name keep
    """ + VERSIONED),
    _enveloped("sales", "buying_groups", """
        buyinggroupid buying_group_id keep
        buyinggroupname buying_group_name keep
    """ + VERSIONED, (), Check("complete", "buying_group_name")),
    _enveloped("sales", "customer_categories", """
        customercategoryid customer_category_id keep
        customercategoryname customer_category_name keep
    """ + VERSIONED),
    _enveloped("sales", "special_deals", """
        specialdealid special_deal_id keep
        stockitemid stock_item_id keep
        customerid customer_id keep
        buyinggroupid buying_group_id keep
        customercategoryid customer_category_id keep
        stockgroupid stock_group_id keep
        dealdescription deal_description keep
        startdate start_date days
        enddate end_date days
        discountamount discount_amount keep
        discountpercentage discount_percentage keep
        unitprice unit_price keep
    """ + EDITED),
    _enveloped("purchasing", "supplier_categories", """
        suppliercategoryid supplier_category_id keep
        suppliercategoryname supplier_category_name keep
    """ + VERSIONED),
    _enveloped("purchasing", "suppliers", """
        supplierid supplier_id keep
        suppliername supplier_name keep
        suppliercategoryid supplier_category_id keep
        primarycontactpersonid primary_contact_person_id keep
        alternatecontactpersonid alternate_contact_person_id keep
        deliverymethodid delivery_method_id keep
        deliverycityid delivery_city_id keep
        postalcityid postal_city_id keep
        supplierreference supplier_reference keep
        bankaccountname bank_account_name keep
        bankaccountbranch bank_account_branch keep
        bankaccountcode bank_account_code keep
        bankaccountnumber bank_account_number keep
        bankinternationalcode bank_international_code keep
        paymentdays payment_days keep
        internalcomments internal_comments keep
        phonenumber phone_number keep
        faxnumber fax_number keep
        websiteurl website_url keep
        deliveryaddressline1 delivery_address_line1 keep
        deliveryaddressline2 delivery_address_line2 keep
        deliverypostalcode delivery_postal_code keep
        deliverylocation delivery_location keep
        postaladdressline1 postal_address_line1 keep
        postaladdressline2 postal_address_line2 keep
        postalpostalcode postal_postal_code keep
    """ + VERSIONED, (), Check("complete", "supplier_category_id"),
               Check("complete", "primary_contact_person_id")),
    _enveloped("purchasing", "purchase_orders", """
        purchaseorderid purchase_order_id keep
        supplierid supplier_id keep
        orderdate order_date days
        deliverymethodid delivery_method_id keep
        contactpersonid contact_person_id keep
        expecteddeliverydate expected_delivery_date days
        supplierreference supplier_reference keep
        isorderfinalized is_order_finalized flag
        comments comments keep
        internalcomments internal_comments keep
    """ + EDITED, ("month", "order_date"), Check("complete", "supplier_id")),
    _enveloped("purchasing", "purchase_order_lines", """
        purchaseorderlineid purchase_order_line_id keep
        purchaseorderid purchase_order_id keep
        stockitemid stock_item_id keep
        orderedouters ordered_outers keep
        description description keep
        receivedouters received_outers keep
        packagetypeid package_type_id keep
        expectedunitpriceperouter expected_unit_price_per_outer keep
        lastreceiptdate last_receipt_date days
        isorderlinefinalized is_order_line_finalized flag
    """ + EDITED, ("month", "last_receipt_date"), Check("complete", "purchase_order_id"),
               Check("complete", "stock_item_id")),
    _enveloped("purchasing", "supplier_transactions", """
        suppliertransactionid supplier_transaction_id keep
        supplierid supplier_id keep
        transactiontypeid transaction_type_id keep
        purchaseorderid purchase_order_id keep
        paymentmethodid payment_method_id keep
        supplierinvoicenumber supplier_invoice_number keep
        transactiondate transaction_date days
        amountexcludingtax amount_excluding_tax keep
        taxamount tax_amount keep
        transactionamount transaction_amount keep
        outstandingbalance outstanding_balance keep
        finalizationdate finalization_date days
        isfinalized is_finalized flag
    """ + EDITED, ("month", "transaction_date"), Check("complete", "supplier_id"),
               Check("complete", "transaction_type_id")),
    _enveloped("warehouse", "colors", """
        colorid color_id keep
        colorname color_name keep
    """ + VERSIONED),
    _enveloped("warehouse", "package_types", """
        packagetypeid package_type_id keep
        packagetypename package_type_name keep
    """ + VERSIONED),
    _enveloped("warehouse", "stock_groups", """
        stockgroupid stock_group_id keep
        stockgroupname stock_group_name keep
    """ + VERSIONED),
    _enveloped("warehouse", "stock_item_holdings", """
        stockitemid stock_item_id keep
        quantityonhand quantity_on_hand keep
        binlocation bin_location keep
        laststocktakequantity last_stocktake_quantity keep
        lastcostprice last_cost_price keep
        reorderlevel reorder_level keep
        targetstocklevel target_stock_level keep
    """ + EDITED),
    _enveloped("warehouse", "stock_item_stock_groups", """
        stockitemstockgroupid stock_item_stock_group_id keep
        stockitemid stock_item_id keep
        stockgroupid stock_group_id keep
    """ + EDITED, (), Check("complete", "stock_item_id"), Check("complete", "stock_group_id")),
)

# All captured tables by landing name.
CAPTURED = {**SPECS, **{s.landing: s for s in (SYSTEM_PARAMETERS, *ENVELOPED)}}
